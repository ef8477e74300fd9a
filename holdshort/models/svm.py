"""Soft-margin support vector classifiers, linear or with an approximated kernel.

Kernels are approximated with Nystroem features (Williams and Seeger, 2001) from a few landmark
rows, giving a linear problem over all training rows. It is solved with Newton's method on a
smoothed hinge loss, gradually reducing the smoothing. Each step aggregates the gradient and
Hessian for all folds and settings at once. About ten steps suffice, whereas `LinearSVC` takes
hundreds of passes per fit. Rows with identical features are deduplicated into one weighted point,
regardless of label and fold.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import batched, chain
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import task_count
from holdshort.functions.scalars import quoted
from holdshort.models.base import (
    ALL_ROWS,
    Models,
    Setting,
    TrainingSet,
    fold_parameters_sql,
    training_bit,
    training_rows_by_fold,
    with_outputs,
)
from holdshort.operators.blocks import ROWS_PER_TASK, Blocks, pack_blocks
from holdshort.operators.calibration import fit_platt_calibration
from holdshort.sources.versions import Version

# Fitting stops when the objective is estimated to be within this relative tolerance of its minimum.
TOLERANCE = 0.004

_MAX_PASSES = 200
# A block's working memory scales with the number of landmarks.
_ROWS_PER_BLOCK = 4096
# Whitening a block's sums instead of its rows amplifies rounding errors by the squared condition
# number of the whitening matrix. Above this condition number, the rows are whitened instead.
_MAX_STEP_SCALE = 1e4
_MIN_SLOPE = 1e-9
_HASH_BITS = 56
# The `trains` bitmask must have room for two inner models per fold.
_CALIBRATION_FOLDS_PER_BATCH = 15


@dataclass(frozen=True)
class SvmSetting(Setting):
    """`gamma` is a number, 'auto' for 1/d, or 'scale' for 1 / (d x variance of all values)."""

    kernel: str = "radial"
    cost: float = 1.0
    gamma: float | str | None = "scale"
    n_landmarks: int = field(default=100, repr=False)


COSTS = (0.1, 1.0, 10.0)
SVM_GRID = [
    *SvmSetting.grid(kernel=["linear"], cost=COSTS, gamma=[None]),
    *SvmSetting.grid(
        kernel=("cubic", "radial", "sigmoid"),
        cost=COSTS,
        gamma=("scale", "auto", 0.1, 0.01),
    ),
]


class _Kernel(NamedTuple):
    name: str
    gamma: float | None
    landmarks: np.ndarray

    def values(self, x: np.ndarray, inner: Callable = np.inner) -> np.ndarray:
        """Evaluate the kernel between rows and landmarks. The linear kernel returns `x` as is."""
        if self.name == "linear":
            return x
        if self.name == "radial":
            x = x - self.landmarks[0]
            landmarks = self.landmarks - self.landmarks[0]
            exponent = inner(x, 2 * self.gamma * landmarks)
            exponent -= self.gamma * (x * x).sum(axis=1, keepdims=True)
            exponent -= self.gamma * (landmarks * landmarks).sum(axis=1)
            return np.exp(exponent, out=exponent)
        products = inner(x, self.gamma * self.landmarks)
        if self.name == "cubic":
            return products * products * products
        if self.name == "sigmoid":
            return np.tanh(products)
        raise ValueError(f"Unknown kernel {self.name!r}.")

    def centred_values(
        self, x_t: np.ndarray, means: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return kernel values minus `means`, with a row of ones appended for the intercept.

        Both the input and the output have one column per sample.
        """
        result = np.empty((len(means) + 1, x_t.shape[1])) if out is None else out
        values, result[-1] = result[:-1], 1
        if self.name == "radial":
            # Append both squared norms so a single matrix product gives the full exponent.
            x = x_t - self.landmarks[0, :, None]
            landmarks = self.landmarks - self.landmarks[0]
            sq_norms = (landmarks * landmarks).sum(axis=1)
            factors = np.column_stack(
                [2 * landmarks, -np.ones(len(sq_norms)), -sq_norms]
            )
            terms = np.vstack([x, (x * x).sum(axis=0), result[-1]])
            np.exp(np.matmul(self.gamma * factors, terms, out=values), out=values)
        else:
            values[:] = self.values(x_t.T, lambda a, b: (b @ a.T).T).T
        values -= means[:, None]
        return result

    def overlaps(self, other: "_Kernel") -> bool:
        """Return whether `other` is the same nonlinear kernel with mostly shared landmarks."""
        if self.name == "linear" or (self.name, self.gamma) != (
            other.name,
            other.gamma,
        ):
            return False
        is_shared = (other.landmarks[:, None] == self.landmarks).all(axis=2).any(axis=1)
        return is_shared.mean() > 0.5

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps kernel values to Nystroem features.

        Inner products of these features approximate the kernel. Components with near-zero or
        negative eigenvalues, which the sigmoid kernel produces, are dropped.
        """
        if self.name == "linear":
            return np.eye(self.landmarks.shape[1])
        eigenvalues, eigenvectors = np.linalg.eigh(self.values(self.landmarks))
        is_positive = eigenvalues > 1e-10 * np.abs(eigenvalues).max()
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])


class Machine(NamedTuple):
    """A fitted classifier with its unsmoothed objective value and calibration parameters."""

    kernel: _Kernel
    weights: np.ndarray
    intercept: float
    objective: float
    sigmoid: tuple[float, float] = (1.0, 0.0)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Compute decision values. Unlike BLAS, einsum gives identical results for equal rows."""
        values = self.kernel.values(x, lambda a, b: np.einsum("nd,md->nm", a, b))
        return np.einsum("nm,m->n", values, self.weights) + self.intercept

    def to_json(self) -> dict:
        kernel = self.kernel._replace(landmarks=self.kernel.landmarks.tolist())
        return self._replace(kernel=kernel, weights=self.weights.tolist())._asdict()

    @classmethod
    def from_json(cls, payload: dict) -> "Machine":
        name, gamma, landmarks = payload["kernel"]
        kernel = _Kernel(name, gamma, np.array(landmarks))
        return cls(
            **{**payload, "kernel": kernel, "weights": np.array(payload["weights"])}
        )


def _build_block(
    groups: np.ndarray, x: np.ndarray, copies: np.ndarray
) -> list[np.ndarray]:
    """Build an [x, label, trains, copies] block. The last three arrays have one row per group."""
    return [
        x,
        groups[:, :1],
        groups[:, 1:],
        copies.T.astype(np.min_scalar_type(int(copies.max()))),
    ]


def _build_point_key(points: DataFrame, groups: Sequence[tuple[int, int]]) -> Column:
    """Build a feature hash key that sorts points used to train the same models together.

    The other models can then skip whole blocks.
    """
    feature_cols = points.columns[: -len(groups)]
    count_cols = points.columns[-len(groups) :]
    masks = [
        f"IF({name} > 0, {trains}L, 0)" for name, (_, trains) in zip(count_cols, groups)
    ]
    mask_prefix = F.shiftleft(F.xxhash64(F.expr(" | ".join(masks))), _HASH_BITS)
    return mask_prefix + F.shiftrightunsigned(
        F.xxhash64(*feature_cols), 64 - _HASH_BITS
    )


def _count_class_rows_per_point(
    label: np.ndarray, trains: np.ndarray, copies: np.ndarray, bit: int
) -> np.ndarray:
    """Count one model's training rows at each point, returning one row per class."""
    class_counts = [
        np.atleast_2d(copies * ((trains & bit != 0) & (label == y))) for y in (0, 1)
    ]
    return np.array([counts.sum(axis=0, dtype=float) for counts in class_counts])


class _NewtonFit:
    """Damped Newton solver for one model. The last parameter is the unpenalised intercept."""

    def __init__(self, kernel: _Kernel, cost: float, fold: int):
        self.kernel = kernel
        self.cost = cost
        self.bit = training_bit(fold)
        self.whitening = kernel.whitening()
        self.mean_values = kernel.values(kernel.landmarks).mean(axis=0)
        self.centre = self.mean_values @ self.whitening
        self.to_features = np.pad(self.whitening, (0, 1))
        self.to_features[-1, -1] = 1
        scales = np.linalg.norm(self.whitening, axis=0)
        self.whitens_sums = scales.max(initial=0) < _MAX_STEP_SCALE * scales.min(
            initial=np.inf
        )
        self.size = len(self.centre) + 1
        self.n_sums = 3 + self.size + self.size**2
        self.point, self.step = np.zeros(self.size), np.zeros(self.size)
        self.rounding = 1.0
        self.rounded_objective = np.inf
        self.n_passes = 0
        self.machine: Machine | None = None

    @property
    def is_done(self) -> bool:
        return self.machine is not None

    def centre_on(self, means: np.ndarray) -> None:
        """Adjust the transform for kernel values centred on `means`, leaving features unchanged."""
        self.to_features[-1, :-1] += (means - self.mean_values) @ self.whitening
        self.mean_values = means

    def sums(
        self, x: np.ndarray, label: np.ndarray, trains: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        """Compute three loss totals, the gradient and the Hessian at the candidate parameters.

        `copies` has one column per point in `x`, and may have one row per (`label`, `trains`) pair.
        """
        class_counts = _count_class_rows_per_point(label, trains, copies, self.bit)
        train_idx = np.flatnonzero(class_counts.any(axis=0))
        values = self.kernel.centred_values(
            x.T.take(train_idx, axis=1), self.mean_values
        )
        return self.sums_of(values, class_counts.take(train_idx, axis=1))

    def sums_of(self, values: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
        """Compute `sums` from centred kernel values and class counts. Overwrites `values`."""
        label, point_idx = class_counts.nonzero()
        sign = 2.0 * label - 1
        cost = self.cost * class_counts[label, point_idx]
        slack = (
            1 - sign * (self.to_features @ (self.point + self.step) @ values)[point_idx]
        )
        smoothed_loss = self.rounding * np.logaddexp(0, slack / self.rounding)
        dloss = -np.expm1(-smoothed_loss / self.rounding)
        losses = [
            cost @ loss for loss in (smoothed_loss, slack.clip(min=0), dloss * slack)
        ]
        sum_by_point = partial(np.bincount, point_idx, minlength=values.shape[1])
        gradient = values @ sum_by_point(-cost * dloss * sign) @ self.to_features
        values *= np.sqrt(
            sum_by_point(cost * (dloss * (1 - dloss) / self.rounding + 1e-9))
        )
        return np.concatenate(
            [losses, gradient, self._feature_products(values).ravel()]
        )

    def _feature_products(self, values: np.ndarray) -> np.ndarray:
        """Compute the sum of feature outer products from kernel values."""
        if self.whitens_sums:
            return self.to_features.T @ (values @ values.T) @ self.to_features
        features = self.to_features.T @ values
        return features @ features.T

    def advance(self, sums: np.ndarray) -> None:
        """Accept the proposed step or backtrack, and stop once the duality gap is small."""
        self.n_passes += 1
        if self.n_passes > _MAX_PASSES:
            raise RuntimeError(
                f"The support vector fit did not converge in {_MAX_PASSES} passes."
            )
        (smoothed_loss, hinge, dual), gradient, hessian = np.split(
            sums, [3, 3 + self.size]
        )
        candidate = self.point + self.step
        penalty_mask = np.append(np.ones(self.size - 1), 0)
        penalty = (penalty_mask * candidate) @ candidate / 2
        if penalty + smoothed_loss > self.rounded_objective:
            self.step /= 4
            return
        gradient = gradient + penalty_mask * candidate
        hessian = hessian.reshape(self.size, self.size) + np.diag(penalty_mask)
        self.point, self.step = candidate, -np.linalg.solve(hessian, gradient)
        self.rounded_objective = penalty + smoothed_loss

        smoothing_error = hinge - dual
        expected_decrease = -gradient @ self.step
        if smoothing_error + expected_decrease <= TOLERANCE * (penalty + hinge):
            intercept = float(candidate[-1] - self.centre @ candidate[:-1])
            weights = self.whitening @ candidate[:-1]
            self.machine = Machine(
                self.kernel, weights, intercept, float(penalty + hinge)
            )
        elif expected_decrease < smoothing_error:
            self.rounding /= 2.5


class _SharedKernelFits:
    """Solvers that share a kernel and many landmarks, so kernel values are computed only once."""

    def __init__(self, solvers: Sequence[_NewtonFit]):
        landmarks = np.vstack([solver.kernel.landmarks for solver in solvers])
        _, unique_idx, inverse = np.unique(
            landmarks, axis=0, return_index=True, return_inverse=True
        )
        self.kernel = solvers[0].kernel._replace(landmarks=landmarks[unique_idx])
        self.mean_values = self.kernel.values(self.kernel.landmarks).mean(axis=0)
        ends = np.cumsum([len(solver.kernel.landmarks) for solver in solvers])
        self.running = []
        for solver, landmark_idx in zip(solvers, np.split(inverse, ends[:-1])):
            solver.centre_on(self.mean_values[landmark_idx])
            self.running.append((solver, np.append(landmark_idx, len(unique_idx))))

    @property
    def is_done(self) -> bool:
        return not self.running

    def sums(self, x: np.ndarray, *counts: np.ndarray) -> np.ndarray:
        """Return the concatenated sums of all active solvers."""
        class_counts = np.array(
            [
                _count_class_rows_per_point(*counts, solver.bit)
                for solver, _ in self.running
            ]
        )
        train_idx = np.flatnonzero(class_counts.any(axis=(0, 1)))
        # Use one buffer, as separate arrays of this size would each need an OS-level allocation.
        n_shared = len(self.mean_values) + 1
        n_scratch = max(len(row_idx) for _, row_idx in self.running)
        shared, scratch = np.split(
            np.empty((n_shared + n_scratch, len(train_idx))), [n_shared]
        )
        self.kernel.centred_values(
            x.T.take(train_idx, axis=1), self.mean_values, shared
        )
        sums = []
        for (solver, row_idx), solver_counts in zip(
            self.running, class_counts.take(train_idx, axis=2)
        ):
            if solver_counts.any():
                values = shared.take(
                    row_idx, axis=0, out=scratch[: len(row_idx)], mode="clip"
                )
                sums.append(solver.sums_of(values, solver_counts))
            else:
                sums.append(np.zeros(solver.n_sums))
        return np.concatenate(sums)

    def advance(self, sums: np.ndarray) -> None:
        """Advance each solver with its slice of `sums` and drop those that have converged."""
        ends = np.cumsum([solver.n_sums for solver, _ in self.running])
        for (solver, _), solver_sums in zip(self.running, np.split(sums, ends[:-1])):
            solver.advance(solver_sums)
        self.running = [
            (solver, row_idx) for solver, row_idx in self.running if not solver.is_done
        ]


def _group_fits_by_kernel(
    solvers: Iterable[_NewtonFit],
) -> list[_NewtonFit | _SharedKernelFits]:
    """Add each solver to the first group with an overlapping kernel, or start a new group."""
    groups = []
    for solver in solvers:
        group = next(
            (group for group in groups if group[0].kernel.overlaps(solver.kernel)), None
        )
        if group is None:
            groups.append(group := [])
        group.append(solver)
    return [
        _SharedKernelFits(group) if len(group) > 1 else group[0] for group in groups
    ]


def _compute_variance_by_fold(blocks: Blocks, folds: Sequence[int]) -> dict[int, float]:
    """Compute the variance of the flattened training feature matrix for each held-out fold."""

    def compute_power_sums(x: np.ndarray, *counts: np.ndarray):
        weights = np.array(
            [
                _count_class_rows_per_point(*counts, training_bit(f)).sum(axis=0)
                for f in folds
            ]
        )
        return weights @ np.column_stack([(x**power).sum(axis=1) for power in range(3)])

    n, total, sum_squares = blocks.sum(compute_power_sums).T
    return dict(zip(folds, sum_squares / n - (total / n) ** 2))


@dataclass(frozen=True)
class SupportVectorMachines(Models):
    """Fitted SVMs that predict by the sign of `margin`. `score` is its sigmoid; see `calibrated`."""

    features: Sequence[str]
    settings: Sequence[SvmSetting]
    machines: Mapping[int, Sequence[Machine]]

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[SvmSetting],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        if not all(all(data.class_sizes(fold)) for fold in folds):
            raise ValueError(
                "A support vector classifier needs training rows of both labels."
            )
        samples = data.samples(
            folds, 3 * max(setting.n_landmarks for setting in settings)
        )
        (points, groups), d = data.training_points(folds), len(data.features)
        n_partitions = task_count(points.sparkSession, data.n_rows, ROWS_PER_TASK)
        array_cols = [data.features, points.columns[d:]]
        key = _build_point_key(points, groups)
        build_block = partial(_build_block, np.array(groups))
        with pack_blocks(
            points, array_cols, key, n_partitions, build_block, _ROWS_PER_BLOCK
        ) as blocks:
            needs_scale = any(setting.gamma == "scale" for setting in settings)
            variances = _compute_variance_by_fold(blocks, folds) if needs_scale else {}
            solvers = {}
            for fold in folds:
                gamma_presets = {
                    "auto": 1 / d,
                    "scale": 1 / (d * (variances.get(fold) or 1)),
                }
                solvers[fold] = []
                for setting in settings:
                    gamma = gamma_presets.get(setting.gamma, setting.gamma)
                    kernel = _Kernel(
                        setting.kernel, gamma, samples[fold][: setting.n_landmarks]
                    )
                    solvers[fold].append(_NewtonFit(kernel, setting.cost, fold))
            blocks.iterate(_group_fits_by_kernel(chain.from_iterable(solvers.values())))
        return cls(
            data.features, settings, {f: [s.machine for s in solvers[f]] for f in folds}
        )

    def calibrated(self, data: TrainingSet, setting_no: int) -> Self:
        """Calibrate each fold's model with Platt scaling, using inner two-fold cross-validation.

        Each half of the training rows is scored by a model trained on the other half. If a half
        is missing a class, the uncalibrated sigmoid of the margin is kept.
        """
        models = self
        for folds in batched(self.machines, _CALIBRATION_FOLDS_PER_BATCH):
            inner_data = data.halved(folds)
            if not all(
                all(inner_data.class_sizes(inner_fold))
                for inner_fold in inner_data.folds
            ):
                continue
            inner_models = self.fit(
                inner_data, [self.settings[setting_no]], inner_data.folds
            )
            inner_train_df = training_rows_by_fold(inner_data, inner_data.folds)
            margins = inner_models._margins(
                inner_train_df.withColumn("fold", F.expr("fold ^ 1"))
            )
            calibration_df = margins.selectExpr(
                "fold DIV 2 AS i", "label", "margin AS score"
            )
            for fit in fit_platt_calibration(calibration_df, ["i"]).collect():
                sigmoid = (max(fit.slope, _MIN_SLOPE), fit.intercept)
                models = models.with_sigmoid(sigmoid, folds[fit.i], setting_no)
        return models

    def with_sigmoid(
        self, sigmoid: tuple[float, float], fold: int, setting_no: int = 0
    ) -> Self:
        """Return a copy with one model's calibration slope and intercept replaced."""
        fold_models = list(self.machines[fold])
        fold_models[setting_no] = fold_models[setting_no]._replace(sigmoid=sigmoid)
        return replace(self, machines={**self.machines, fold: fold_models})

    def predict(self, df: DataFrame) -> DataFrame:
        sigmoids = {
            fold: [m.sigmoid for m in models] for fold, models in self.machines.items()
        }
        sigmoid = f"{fold_parameters_sql(['slope', 'intercept'], sigmoids)}[setting_no]"
        return self._margins(df).selectExpr(
            "*",
            f"1 / (1 + exp(-({sigmoid}.slope * margin + {sigmoid}.intercept))) AS score",
            "int(margin > 0) AS prediction",
        )

    def _margins(self, df: DataFrame) -> DataFrame:
        if all(setting.kernel == "linear" for setting in self.settings):
            return self._linear_margins(df)
        models_by_fold = dict(self.machines)

        def compute_margins(fold: int, x: np.ndarray) -> np.ndarray:
            return np.column_stack([model.margins(x) for model in models_by_fold[fold]])

        return with_outputs(
            df, self.features, compute_margins, len(self.settings), "margin"
        )

    def _linear_margins(self, df: DataFrame) -> DataFrame:
        names = [f"w{i}" for i in range(len(self.features))]
        params = {
            f: [[m.intercept, *m.weights] for m in ms]
            for f, ms in self.machines.items()
        }
        params_sql = f"posexplode({fold_parameters_sql(['b', *names], params)}) AS (setting_no, _p)"
        terms = "".join(
            f" + _p.{w} * {quoted(x)}" for w, x in zip(names, self.features)
        )
        return (
            df.selectExpr("*", params_sql)
            .withColumn("margin", F.expr(f"_p.b{terms}"))
            .drop("_p")
        )

    def save(self, version: Version, name: str) -> None:
        folds = [
            [fold, [m.to_json() for m in models]]
            for fold, models in self.machines.items()
        ]
        settings = list(map(asdict, self.settings))
        version.notes[name] = {
            "features": self.features,
            "settings": settings,
            "folds": folds,
        }

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        metadata = version.notes[name]
        models = {
            fold: list(map(Machine.from_json, payloads))
            for fold, payloads in metadata["folds"]
        }
        settings = [SvmSetting(**setting) for setting in metadata["settings"]]
        return cls(metadata["features"], settings, models)
