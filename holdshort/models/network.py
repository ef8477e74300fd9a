"""Fully connected neural networks with tanh or ReLU activations and L2 regularisation.

MLlib's multilayer perceptron supports neither. Training is full-batch on a single global model: in
each pass, tasks sum their blocks' gradients, and the total drives a quasi-Newton step. All folds
and settings share the passes. Rows are hash-partitioned into blocks and partial sums are added in
fixed point, so the weights are bitwise identical regardless of row order or input partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df, task_count
from holdshort.functions.scalars import DEFAULT_SEED
from holdshort.models.base import (
    ALL_ROWS,
    Models,
    Setting,
    TrainingSet,
    training_bit,
    with_outputs,
    with_prediction,
)
from holdshort.models.descent import LBFGSOptimizer
from holdshort.operators.blocks import Blocks, pack_blocks_by_hash
from holdshort.sources.versions import Version

WEIGHT_SCHEMA = "layer int, from_unit int, to_unit int, weight double"

# Small enough for a block's hidden activations to fit in the CPU cache.
_ROWS_PER_BLOCK = 4096
# Larger temporary arrays would be reallocated from the operating system for every block.
_BACKPROP_BATCH_ROWS = 512
_ROWS_PER_TASK = 500_000
# Multiples of this value sum exactly in any order, for totals of up to 8,192.
_FIXED_POINT_RESOLUTION = 2.0**-40
# Prevents whitening from amplifying tiny differences between nearly collinear features.
_WHITENING_RIDGE = 0.01


@dataclass(frozen=True)
class NetworkSetting(Setting):
    """Neural network hyperparameters.

    The loss is the mean log loss plus `penalty` * sum(weights ** 2) / (2 * n_rows), excluding
    biases. Training stops early once it improves by less than `tolerance` over `patience` passes.
    """

    hidden: tuple[int, ...] = (100,)
    activation: str = "relu"
    penalty: float = 0.0001
    tolerance: float = field(default=1e-3, repr=False)
    patience: int = field(default=10, repr=False)
    max_passes: int = field(default=1000, repr=False)


NETWORK_GRID = NetworkSetting.grid(
    hidden=((50,), (100,), (50, 50), (100, 50)),
    activation=("tanh", "relu"),
    penalty=(0.0001, 0.001, 0.01),
)

# Each activation, and its derivative in terms of its own output. Both may overwrite their input.
_ACTIVATIONS = {
    "tanh": (
        lambda z: np.tanh(z, out=z),
        lambda h: np.subtract(1, np.square(h, out=h), out=h),
    ),
    "relu": (lambda z: np.maximum(z, 0, out=z), lambda h: h > 0),
}


@dataclass(frozen=True)
class NetworkArchitecture:
    """A network's layer structure. Weights are passed as one flat vector for the optimiser."""

    setting: NetworkSetting
    n_inputs: int

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (a + 1, b) for a, b in pairwise([self.n_inputs, *self.setting.hidden, 1])
        ]

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the weights as one matrix per layer, with the bias in the last row."""
        layers, offset = [], 0
        for shape in self._shapes():
            layers.append(weights[offset : offset + math.prod(shape)].reshape(shape))
            offset += math.prod(shape)
        return layers

    def initial_weights(self) -> np.ndarray:
        rng = np.random.default_rng(DEFAULT_SEED)
        return np.concatenate(
            [
                rng.uniform(-1, 1, a * b) * math.sqrt(6 / (a + b))
                for a, b in self._shapes()
            ]
        )

    def outputs(self, weights: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input, each hidden layer's output and the log odds."""
        activate, _ = _ACTIVATIONS[self.setting.activation]
        *hidden_layers, output_layer = self.layers(weights)
        activations = [x]
        for layer in hidden_layers:
            pre_activation = activations[-1] @ layer[:-1]
            pre_activation += layer[-1]
            activations.append(activate(pre_activation))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def log_loss(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return one vector holding the log loss summed over the rows, then its gradient."""
        *inputs, log_odds = self.outputs(weights, x)
        delta = _sigmoid(log_odds) - y[:, None]
        gradients = []
        for layer, layer_input in zip(reversed(self.layers(weights)), reversed(inputs)):
            gradients = [(layer_input.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            if layer_input is not x:
                delta = self._passed_back(delta, layer, layer_input)
        loss = (np.logaddexp(0, log_odds.ravel()) - y * log_odds.ravel()).sum(
            dtype=float
        )
        return np.concatenate([[loss], *gradients])

    def _passed_back(
        self, delta: np.ndarray, layer: np.ndarray, h: np.ndarray
    ) -> np.ndarray:
        """Backpropagate `delta` through `layer`, overwriting its input activations `h`."""
        _, derivative = _ACTIVATIONS[self.setting.activation]
        for start in range(0, len(h), _BACKPROP_BATCH_ROWS):
            batch = slice(start, start + _BACKPROP_BATCH_ROWS)
            np.multiply(
                np.dot(delta[batch], layer[:-1].T), derivative(h[batch]), out=h[batch]
            )
        return h

    def penalty(self, weights: np.ndarray, whitening: np.ndarray) -> np.ndarray:
        """Return the L2 penalty on the weights in unwhitened input space, then its gradient."""
        gradient = weights.copy()
        for layer in self.layers(gradient):
            layer[-1] = 0
        first_layer = self.layers(gradient)[0][:-1]
        first_layer[:] = whitening.T @ (whitening @ first_layer)
        return self.setting.penalty * np.append(weights @ gradient / 2, gradient)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _FIXED_POINT_RESOLUTION) * _FIXED_POINT_RESOLUTION


class Inputs(NamedTuple):
    """One model's training row filter and the transform that centres and whitens its features.

    Whitened inputs need far fewer passes to converge. The final weights absorb the transform.
    """

    bit: int
    n_rows: int
    centre: np.ndarray
    whitening: np.ndarray

    @classmethod
    def measure(
        cls, blocks: Blocks, row_counts: Mapping[int, int]
    ) -> dict[int, "Inputs"]:
        """Fit the whitening transform for each held-out fold, given its training row count."""

        def get_bounds(bit: int, x: np.ndarray, _, fold_mask: np.ndarray) -> np.ndarray:
            return np.min(
                [x, -x], axis=1, initial=np.inf, where=(fold_mask & bit != 0)[:, None]
            )

        bounds = blocks.sums(
            [partial(get_bounds, training_bit(f)) for f in row_counts], np.minimum
        )
        scaled = []
        for (fold, n_rows), fold_bounds in zip(row_counts.items(), bounds):
            low, high = (
                fold_bounds * [[1], [-1]] if n_rows else np.zeros_like(fold_bounds)
            )
            scale = np.diag(1 / np.where(high > low, high - low, np.inf))
            scaled.append(cls(training_bit(fold), max(n_rows, 1), low, scale))
        moments = blocks.sums([inputs._moments for inputs in scaled])
        return {
            fold: inputs._whitened(m)
            for fold, inputs, m in zip(row_counts, scaled, moments)
        }

    def of(
        self, x: np.ndarray, label: np.ndarray, fold_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the transformed features and the labels of a block's training rows."""
        train_idx = np.flatnonzero(fold_mask & self.bit != 0)
        columns = x.T.take(train_idx, axis=1, mode="wrap")
        columns -= self.centre[:, None]
        return [columns.T @ self.whitening, label.take(train_idx)]

    def _moments(self, *block: np.ndarray) -> np.ndarray:
        design_matrix = np.pad(self.of(*block)[0], ((0, 0), (1, 0)), constant_values=1)
        return _round_to_fixed_point(design_matrix.T @ design_matrix / self.n_rows)

    def _whitened(self, moments: np.ndarray) -> "Inputs":
        mean = moments[0, 1:]
        scale = np.diag(self.whitening)
        covariance = moments[1:, 1:] - np.outer(mean, mean)
        sd = np.sqrt(np.diag(covariance).clip(min=1000 * _FIXED_POINT_RESOLUTION))
        eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(sd, sd))
        zca_matrix = (
            eigvecs / np.sqrt(eigvals.clip(min=0) + _WHITENING_RIDGE) @ eigvecs.T
        )
        centre = self.centre + mean / np.where(scale > 0, scale, np.inf)
        return self._replace(
            centre=centre, whitening=(scale / sd)[:, None] * zca_matrix
        )


def _share(
    network: NetworkArchitecture,
    inputs: Inputs,
    weights: np.ndarray,
    *block: np.ndarray,
) -> np.ndarray:
    arrays = (array.astype(np.float32) for array in (weights, *inputs.of(*block)))
    return _round_to_fixed_point(network.log_loss(*arrays) / inputs.n_rows)


class NetworkFit:
    """Training state for one network. Retains the weights with the lowest loss seen."""

    def __init__(self, network: NetworkArchitecture, inputs: Inputs):
        self.network = network
        self.inputs = inputs
        self.is_done = False
        self.descent = LBFGSOptimizer(network.initial_weights())
        self.losses = []

    @property
    def sums(self) -> Callable[..., np.ndarray]:
        """A function giving a block's contribution to the trial's mean log loss and gradient."""
        return partial(_share, self.network, self.inputs, self.descent.trial)

    def advance(self, sums: np.ndarray) -> None:
        """Add the L2 penalty to the aggregated loss and gradient, and take an optimiser step."""
        setting = self.network.setting
        inputs = self.inputs
        total = (
            sums
            + self.network.penalty(self.descent.trial, inputs.whitening) / inputs.n_rows
        )
        self.descent.report(total[0], total[1:])
        self.losses.append(self.descent.value)
        past_losses = self.losses[: -setting.patience]
        has_plateaued = (
            bool(past_losses) and past_losses[-1] - self.losses[-1] < setting.tolerance
        )
        self.is_done = has_plateaued or len(self.losses) >= setting.max_passes

    def weights(self) -> np.ndarray:
        """Return the best weights, converted to apply to the unwhitened features."""
        weights = self.descent.point.copy()
        first_layer = self.network.layers(weights)[0]
        first_layer[:-1] = self.inputs.whitening @ first_layer[:-1]
        first_layer[-1] -= self.inputs.centre @ first_layer[:-1]
        return weights


@dataclass(frozen=True)
class NeuralNetworks(Models):
    """Fitted network weights for each held-out fold, in the order of the settings."""

    features: Sequence[str]
    settings: Sequence[NetworkSetting]
    weights: Mapping[int, Sequence[np.ndarray]]

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[NetworkSetting],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        networks = [
            NetworkArchitecture(setting, len(data.features)) for setting in settings
        ]
        train_df = data.rows_training(folds)
        cols = [data.features, "label", "trains"]
        n_parts = task_count(train_df.sparkSession, data.n_rows, _ROWS_PER_TASK)
        n_blocks = max(1, math.ceil(data.n_rows / _ROWS_PER_BLOCK))
        key = F.xxhash64("row_id", "label", *data.features)
        with pack_blocks_by_hash(train_df, cols, key, n_parts, n_blocks) as blocks:
            inputs = Inputs.measure(
                blocks, {fold: sum(data.class_sizes(fold)) for fold in folds}
            )
            fits = {
                f: [NetworkFit(network, inputs[f]) for network in networks]
                for f in folds
            }
            blocks.iterate(chain.from_iterable(fits.values()))
        return cls(
            data.features,
            settings,
            {f: [fit.weights() for fit in fits[f]] for f in folds},
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        networks = [
            NetworkArchitecture(setting, len(self.features))
            for setting in self.settings
        ]
        weights = dict(self.weights)

        def predict_proba(fold: int, x: np.ndarray) -> np.ndarray:
            log_odds = [
                net.outputs(w, x)[-1] for net, w in zip(networks, weights[fold])
            ]
            return _sigmoid(np.hstack(log_odds))

        return with_prediction(
            with_outputs(rows, self.features, predict_proba, len(networks))
        )

    def weight_table(self, spark: SparkSession, fold: int = ALL_ROWS) -> DataFrame:
        """Return one row per weight of the first setting's network.

        Layers and units are numbered from 1; unit 0 is the bias.
        """
        layers = NetworkArchitecture(self.settings[0], len(self.features)).layers(
            self.weights[fold][0]
        )
        records = [
            (layer_no, (source + 1) % len(layer), target + 1, weight)
            for layer_no, layer in enumerate(layers, start=1)
            for (source, target), weight in np.ndenumerate(layer)
        ]
        return create_local_df(spark, records, WEIGHT_SCHEMA)

    def save(self, version: Version, name: str) -> None:
        version.notes[name] = {
            "features": self.features,
            "settings": [asdict(setting) for setting in self.settings],
            "networks": [
                [f, [w.tolist() for w in weights]]
                for f, weights in self.weights.items()
            ],
        }

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        metadata = version.notes[name]
        return cls(
            metadata["features"],
            [NetworkSetting(**setting) for setting in metadata["settings"]],
            {
                fold: list(map(np.array, weights))
                for fold, weights in metadata["networks"]
            },
        )
