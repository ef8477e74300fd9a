"""Gradient-boosted trees on the log loss, with second-order updates (Chen and Guestrin, 2016).

MLlib's implementation uses unregularised first-order updates, samples split thresholds and rows by
position, and runs separate jobs for every model. Here the rows are partitioned once and never
reshuffled. Each pass grows one level of the current tree for every fold and setting, and tasks
return only histograms. The trees do not depend on row order or partitioning.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import task_count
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
from holdshort.models.boosting_steps import (
    TreeRegularization,
    TreeSample,
    Step,
    LevelWiseTreeBuilder,
    HistogramRequest,
    compute_margins,
    margins_to_probabilities,
)
from holdshort.models.tree_bins import DEFAULT_BINS, Bins, as_values, learn_bins
from holdshort.operators.blocks import ROWS_PER_TASK, Blocks, pack_blocks
from holdshort.sources.versions import Version

_ROWS_PER_BLOCK = 50_000
# Training makes hundreds of short passes, so the overhead of smaller tasks would outweigh the gain.
_LEAST_ROWS_PER_TASK = 50_000
# Maximum result size per task and pass. A level whose histograms exceed it takes several passes.
_MAX_TALLY_BYTES = 8 * 2**20
# Binning and caching a block takes about as long as scoring it with this many trees.
_RENEWAL_COST = 32


@dataclass(frozen=True)
class BoostingParams(Setting):
    """Boosting hyperparameters. Each tree is trained on its own row and feature subsample.

    A leaf's value is `rate` times its Newton step, with an L2 `penalty`. A split must reduce the
    regularised loss by more than `min_gain` and leave each child a Hessian sum, the sum of
    p (1 - p), of at least `min_child_weight`. Ties go to the first feature, then to the lowest
    threshold.
    """

    n_trees: int = 100
    rate: float = 0.1
    max_depth: int = 3
    row_share: float = 1.0
    feature_share: float = 1.0
    penalty: float = field(default=1.0, repr=False)
    min_child_weight: float = field(default=1.0, repr=False)
    min_gain: float = field(default=1e-6, repr=False)
    max_bins: int = field(default=DEFAULT_BINS, repr=False)

    def __post_init__(self):
        if min(self.n_trees, self.max_depth, self.rate, self.penalty) <= 0:
            raise ValueError("Trees, depth, rate and penalty must be positive.")
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "The shares of rows and features must be above 0 and at most 1."
            )

    @property
    def batch_share(self) -> float:
        return 1 / 12


# Settings that differ only in `n_trees` are adjacent, so that they share one training run.
BOOSTING_GRID = BoostingParams.grid(
    max_depth=(3, 5, 7),
    rate=(0.01, 0.1, 0.2),
    row_share=(0.8, 1.0),
    feature_share=(0.8, 1.0),
    n_trees=(100, 200, 300),
)


class Booster(NamedTuple):
    """A fitted ensemble: the base margin (log odds of the training labels) and the trees."""

    start: float
    steps: Sequence[Step]


@dataclass(eq=False)
class _BoosterTrainer:
    """Training state for one booster, with split thresholds stored as bin indices."""

    setting: BoostingParams
    fold: int
    bins: Bins
    start: float
    steps: list[Step] = field(default_factory=list)

    @property
    def is_done(self) -> bool:
        return len(self.steps) == self.setting.n_trees

    def next_growth(self) -> LevelWiseTreeBuilder:
        setting = self.setting
        n_features = len(self.bins.cuts)
        rng = np.random.default_rng([DEFAULT_SEED, len(self.steps)])
        sampled = rng.permutation(n_features)[
            : max(1, int(setting.feature_share * n_features))
        ]
        seed = int(rng.integers(2**62))
        return LevelWiseTreeBuilder(
            TreeRegularization(
                *(getattr(setting, name) for name in TreeRegularization._fields)
            ),
            TreeSample(
                training_bit(self.fold), seed, setting.row_share, np.sort(sampled)
            ),
        )

    def booster(self, n_trees: int) -> Booster:
        return Booster(
            self.start, [t.on_values(self.bins.cuts) for t in self.steps[:n_trees]]
        )


class _BoostingStage:
    """A sequence of boosting rounds on blocks whose margins are computed once, at the start.

    In every pass, tasks apply the trees built since then to the cached margins. Each stage restarts
    from the packed rows, so lineage does not grow and a lost block is recomputed in one step.
    """

    def __init__(self, trainers: Sequence[_BoosterTrainer]):
        self._fits = trainers
        self._binnings = list(dict.fromkeys(trainer.bins for trainer in trainers))
        self._n_applied = [len(trainer.steps) for trainer in trainers]

    def run(self, packed: Blocks) -> None:
        binnings = self._binnings
        models = [(t.start, list(t.steps), binnings.index(t.bins)) for t in self._fits]

        def bin_and_score_block(
            x, label, fold_mask, copies, row_id
        ) -> list[np.ndarray]:
            binned = np.array(
                [bins.encode(as_values(x)).T for bins in binnings], order="C"
            )
            margins = [
                compute_margins(base, trees, binned[i]) for base, trees, i in models
            ]
            return [
                label.astype(np.int8),
                fold_mask,
                copies,
                row_id,
                binned,
                np.array(margins),
            ]

        # The stage length balances the cost of rebuilding the cache against applying pending trees.
        depth = max(trainer.setting.max_depth for trainer in self._fits)
        n_rounds = math.ceil(
            math.sqrt(4 * (max(self._n_applied) + _RENEWAL_COST) / (depth + 1))
        )
        with packed.converted(bin_and_score_block) as blocks:
            for _ in range(n_rounds):
                self._grow_trees(blocks)

    def _grow_trees(self, blocks: Blocks) -> None:
        """Add one tree to every unfinished booster."""
        builders = {
            i: t.next_growth() for i, t in enumerate(self._fits) if not t.is_done
        }
        while requests := [
            self._request(i, b) for i, b in builders.items() if b.wanted
        ]:
            histograms = {request.model: {} for request in requests}
            for batch in _batch_requests(requests):
                for request, sums in zip(batch, blocks.sums([r.tally for r in batch])):
                    histograms[request.model].update(zip(request.nodes, sums))
            for i, by_node in histograms.items():
                builders[i].advance(by_node)
        for i, builder in builders.items():
            self._fits[i].steps.append(builder.step())

    def _request(self, i: int, builder: LevelWiseTreeBuilder) -> HistogramRequest:
        trainer = self._fits[i]
        return HistogramRequest(
            binning=self._binnings.index(trainer.bins),
            model=i,
            n_bins=trainer.bins.width,
            sample=builder.sample,
            pending=trainer.steps[self._n_applied[i] :],
            growing=builder.step(),
            nodes=builder.wanted,
        )


def _batch_requests(
    requests: Sequence[HistogramRequest],
) -> Iterator[list[HistogramRequest]]:
    """Split and batch requests so that each pass fits the byte limit or covers a single node."""
    batch, n_bytes = [], 0
    for request in requests:
        node_bytes = (
            2 * len(request.sample.features) * request.n_bins * np.int64().itemsize
        )
        max_nodes = max(1, _MAX_TALLY_BYTES // node_bytes)
        for offset in range(0, len(request.nodes), max_nodes):
            nodes = request.nodes[offset : offset + max_nodes]
            if batch and n_bytes + len(nodes) * node_bytes > _MAX_TALLY_BYTES:
                yield batch
                batch, n_bytes = [], 0
            batch.append(request._replace(nodes=nodes))
            n_bytes += len(nodes) * node_bytes
    yield batch


def _get_max_tree_settings(settings: Sequence[BoostingParams]) -> list[BoostingParams]:
    """For each setting, return the otherwise identical setting with the largest `n_trees`."""
    largest = {
        replace(s, n_trees=1): s for s in sorted(settings, key=lambda s: s.n_trees)
    }
    return [largest[replace(setting, n_trees=1)] for setting in settings]


@dataclass(frozen=True)
class BoostedTrees(Models):
    """Fitted boosters for each held-out fold, in the order of the settings."""

    features: Sequence[str]
    boosters: Mapping[int, Sequence[Booster]]

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[BoostingParams],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        if data.n_levels:
            raise ValueError(
                "Boosting takes numbers; encode categorical features first."
            )
        # Deduplicate only without row subsampling, which would keep or drop all copies together.
        if all(setting.row_share == 1 for setting in settings):
            train_df = data.distinct_training(folds)
        else:
            train_df = data.rows_training(folds).withColumn("copies", F.lit(1))
        n_parts = min(
            task_count(train_df.sparkSession, data.n_rows, ROWS_PER_TASK),
            1 + data.n_rows // _LEAST_ROWS_PER_TASK,
        )
        cols = [data.features, "label", "trains", "copies", "row_id"]
        train_df = train_df.withColumn("row_id", F.xxhash64("row_id"))
        max_settings = _get_max_tree_settings(settings)
        trainers = {}

        key = F.col("row_id")
        with pack_blocks(
            train_df, cols, key, n_parts, rows_per_block=_ROWS_PER_BLOCK
        ) as packed:
            n_levels = [0] * len(data.features)
            bins = {
                n: learn_bins(packed, folds, n_levels, n)
                for n in {s.max_bins for s in max_settings}
            }
            for fold in folds:
                # Add-one smoothing keeps the log odds finite.
                n0, n1 = (size + 1 for size in data.class_sizes(fold))
                for s in max_settings:
                    trainers[fold, s] = _BoosterTrainer(
                        s, fold, bins[s.max_bins][fold], math.log(n1 / n0)
                    )
            while active := [
                trainer for trainer in trainers.values() if not trainer.is_done
            ]:
                _BoostingStage(active).run(packed)

        sizes = [
            (largest, setting.n_trees)
            for largest, setting in zip(max_settings, settings)
        ]
        return cls(
            data.features,
            {f: [trainers[f, s].booster(n) for s, n in sizes] for f in folds},
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        boosters = dict(self.boosters)
        n_settings = max(map(len, boosters.values()))

        def predict_proba(fold: int, x: np.ndarray) -> np.ndarray:
            columns = as_values(x.T)
            margins = [
                compute_margins(base, trees, columns) for base, trees in boosters[fold]
            ]
            return margins_to_probabilities(np.column_stack(margins))

        return with_prediction(
            with_outputs(rows, self.features, predict_proba, n_settings)
        )

    def save(self, version: Version, name: str) -> None:
        def serialize(booster: Booster) -> list:
            trees = [
                [np.asarray(part).tolist() for part in tree] for tree in booster.steps
            ]
            return [booster.start, trees]

        boosters = [
            [fold, list(map(serialize, models))]
            for fold, models in self.boosters.items()
        ]
        version.notes[name] = {"features": self.features, "boosters": boosters}

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        def deserialize(base: float, trees: list) -> Booster:
            return Booster(
                base, [Step(*map(np.array, parts), depth) for *parts, depth in trees]
            )

        metadata = version.notes[name]
        boosters = {
            f: [deserialize(*b) for b in models] for f, models in metadata["boosters"]
        }
        return cls(metadata["features"], boosters)
