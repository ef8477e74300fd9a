"""Decision trees, random forests and extremely randomised trees.

MLlib does not support extremely randomised trees, a minimum split size or depths beyond 30. It
computes cut points from a sample and rescans the table for every fit. This implementation computes
cut points from all rows or tries every threshold, and shares scans across all folds and settings.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, partial, reduce
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df, task_count
from holdshort.functions.scalars import DEFAULT_SEED
from holdshort.models.base import ALL_ROWS, Models, TrainingSet, with_prediction
from holdshort.models.draws import splitmix64
from holdshort.models.tree_bins import Bins, as_values, learn_bins
from holdshort.models.tree_exact import ExactSplitter
from holdshort.models.tree_frontier import MIN_TOP_TREE_DEPTH, Tree
from holdshort.models.tree_growth import (
    TOP_TREE_PART,
    unpack_records,
    iter_parts,
    grow_trees,
    get_max_subtree_rows,
)
from holdshort.models.tree_listing import build_node_table
from holdshort.models.tree_nodes import (
    LEAF,
    NODE_DTYPE,
    OPEN,
    SPLIT,
    ExtraTreesSetting,
    ForestSetting,
    Splitter,
    TreeSetting,
)
from holdshort.models.tree_scoring import score_by_shuffle, score_by_broadcast
from holdshort.operators.blocks import (
    ROWS_PER_TASK,
    pack_blocks,
    group_indices_by_value,
)
from holdshort.operators.joins import broadcast_limit
from holdshort.operators.metrics import confusion_counts
from holdshort.sources.versions import Version

TREE_GRID = TreeSetting.grid(
    criterion=("gini", "entropy"),
    max_depth=(5, 10, 15, 20, 25, 30, 40, 50, None),
    min_split=(2, 5, 10, 20, 30),
    min_leaf=(1, 2, 4, 8, 16),
    max_features=("sqrt", "log2", "all"),
    balanced=(True, False),
)
PLAIN_TREE_GRID = TreeSetting.grid(
    criterion=("gini", "entropy"),
    max_depth=(5, 10, 15, 20, None),
    min_split=(2, 5, 10),
    min_leaf=(1, 2, 4),
)
_ENSEMBLE_PARAM_GRID = {
    "n_trees": (100, 200, 300),
    "max_depth": (10, 20, None),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
}
FOREST_GRID = ForestSetting.grid(**_ENSEMBLE_PARAM_GRID)
EXTRA_TREES_GRID = ExtraTreesSetting.grid(**_ENSEMBLE_PARAM_GRID)

# Conservative estimate for sizing broadcasts; a top tree has about five nodes per subtree group.
_TOP_TREE_BYTES_PER_SUBTREE_GROUP = 16 * NODE_DTYPE.itemsize
# Small enough for a block to stay in the CPU cache while every tree processes it.
_ROWS_PER_BLOCK = 30_000


def _create_splitter(setting: TreeSetting, **splitter_kwargs: Sequence) -> Splitter:
    return (ExactSplitter if setting.is_exact else Splitter)(setting, **splitter_kwargs)


def _initialize_trees(
    data: TrainingSet, n_levels: list[int], settings: Sequence[TreeSetting], fold: int
) -> Iterator[Tree]:
    for setting_no, setting in enumerate(settings):
        class_weights = [1.0, 1.0]
        if setting.balanced:
            sizes = data.class_sizes(fold)
            class_weights = [sum(sizes) / (2 * max(size, 1)) for size in sizes]
        feature_idx = [
            data.features.index(name) for name in setting.only_features or data.features
        ]
        splitter_kwargs = {
            "n_levels": n_levels,
            "features": feature_idx,
            "class_weights": class_weights,
        }
        splitter = _create_splitter(setting, **splitter_kwargs)
        for seed in splitmix64(
            np.array([DEFAULT_SEED]), np.arange(setting.n_trees)
        ).view(np.int64):
            root = np.zeros(1, dtype=NODE_DTYPE)
            root["state"], root["threshold"], root["seed"] = OPEN, np.inf, seed
            yield Tree(fold, setting_no, splitter, root)


def _build_block_arrays(
    exact: bool, x: np.ndarray, *vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    label, fold_bitmask, copies, row_ids = vectors
    return (
        as_values(x, exact),
        label.astype(np.int8),
        fold_bitmask,
        copies,
        splitmix64(row_ids, DEFAULT_SEED),
    )


def _attach_subtrees(
    tree: Tree, max_subtree_rows: int, subtrees: Mapping[int, np.ndarray]
) -> Tree:
    """Assemble the full tree by replacing each open node with the root of its subtree."""
    parts = [tree.nodes.copy()]
    n_nodes = len(tree.nodes)
    for group_id, member_idx in group_indices_by_value(
        tree.lots(max_subtree_rows)
    ).items():
        nodes = subtrees[group_id]
        root_ids = tree.open_ids()[member_idx]
        new_ids = np.append(root_ids, n_nodes + np.arange(len(nodes) - len(root_ids)))
        nodes["left"] = new_ids[nodes["left"]]
        parts[0][root_ids] = nodes[: len(root_ids)]
        parts.append(nodes[len(root_ids) :])
        n_nodes += len(parts[-1])
    return replace(tree, nodes=np.concatenate(parts))


@dataclass(frozen=True)
class Trees(Models):
    """Fitted tree models. A row's score is its leaf's positive-class fraction, averaged over trees.

    Nodes are stored in the `parts` DataFrame and are broadcast for scoring if they fit the limit.
    Otherwise the top trees are broadcast in batches and rows are shuffled to their subtrees.
    """

    features: Sequence[str]
    trees: Sequence[Tree]
    lot_rows: int
    parts: DataFrame

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Sequence[TreeSetting],
        folds: Sequence[int] = (ALL_ROWS,),
    ) -> Self:
        n_levels = [data.n_levels.get(name, 0) for name in data.features]
        trees = [
            tree
            for fold in folds
            for tree in _initialize_trees(data, n_levels, settings, fold)
        ]
        n_rows = max(sum(data.class_sizes(fold)) for fold in folds)
        train_df = data.distinct_training(folds)
        max_subtree_rows = get_max_subtree_rows(n_rows)
        batch_size = _count_top_trees_per_broadcast(
            train_df,
            _TOP_TREE_BYTES_PER_SUBTREE_GROUP * (n_rows // max_subtree_rows + 1),
        )

        block_columns = [data.features, "label", "trains", "copies", "row_id"]
        n_partitions = task_count(train_df.sparkSession, data.n_rows, ROWS_PER_TASK)
        partition_key = F.xxhash64("row_id")
        convert = partial(
            _build_block_arrays, any(setting.is_exact for setting in settings)
        )
        packed = pack_blocks(
            train_df,
            block_columns,
            partition_key,
            n_partitions,
            convert,
            _ROWS_PER_BLOCK,
            in_order=False,
        )
        with packed as blocks:
            get_bins = cache(partial(learn_bins, blocks, folds, n_levels))
            empty_bins = Bins([()] * len(n_levels), n_levels)
            initial_trees = [
                replace(
                    t,
                    bins=(
                        get_bins(t.splitter.setting.max_bins)[t.fold]
                        if n_rows
                        else empty_bins
                    ),
                )
                for t in trees
            ]
            batches = batched(enumerate(initial_trees), batch_size)
            part_dfs = [
                grow_trees(blocks, dict(batch), max_subtree_rows) for batch in batches
            ]
        return cls(
            data.features, trees, max_subtree_rows, reduce(DataFrame.union, part_dfs)
        )

    @cached_property
    def whole(self) -> dict[int, Tree] | None:
        """The fully assembled trees, or None if they exceed the broadcast limit."""
        n_nodes = self.parts.agg(F.sum(F.size("state"))).first()[0]
        if n_nodes * NODE_DTYPE.itemsize > broadcast_limit(self.parts):
            return None
        return {
            tree_no: _attach_subtrees(
                replace(self.trees[tree_no], nodes=parts[TOP_TREE_PART]),
                self.lot_rows,
                parts,
            )
            for tree_no, parts in _collect_nodes(self.parts).items()
        }

    def predict(self, df: DataFrame) -> DataFrame:
        n_settings = self.trees[-1].setting_no + 1
        if self.whole is not None:
            return with_prediction(
                score_by_broadcast(df, self.features, self.whole, n_settings)
            )
        batches = (
            (top_trees, parts_df.filter(f"part != {TOP_TREE_PART}"))
            for top_trees, parts_df in self._groups()
        )
        scored_df = score_by_shuffle(
            df, self.features, batches, self.lot_rows, n_settings
        )
        return with_prediction(scored_df)

    def training_counts(self, data: TrainingSet) -> DataFrame:
        """Return training confusion counts. Single trees without bootstrap reuse leaf counts."""
        trees = self.trees
        if any(
            t.splitter.setting.n_trees > 1 or t.splitter.setting.bootstrap
            for t in trees
        ):
            return super().training_counts(data)

        def aggregate_leaf_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_no, _, fields in iter_parts(batches):
                tree = trees[tree_no]
                nodes = unpack_records(fields, NODE_DTYPE)
                leaves = nodes[nodes["state"] == LEAF]
                predicted = tree.splitter.votes(leaves) > 0.5
                counts = [
                    np.bincount(predicted, leaves[field], 2) for field in ("n0", "n1")
                ]
                model_keys = {
                    "setting_no": [tree.setting_no] * 4,
                    "fold": [tree.fold] * 4,
                }
                cells = {"label": [0, 0, 1, 1], "prediction": [0, 1, 0, 1]}
                yield pa.record_batch(
                    {**model_keys, **cells, "n": np.concatenate(counts).astype(int)}
                )

        schema = "setting_no long, fold long, label long, prediction long, n long"
        counts_df = self.parts.mapInArrow(aggregate_leaf_counts, schema)
        return confusion_counts(counts_df, ["setting_no", "fold"], weight="n")

    def _groups(self) -> Iterator[tuple[dict[int, Tree], DataFrame]]:
        is_top_tree = F.col("part") == TOP_TREE_PART
        max_nodes = (
            self.parts.filter(is_top_tree).agg(F.max(F.size("state"))).first()[0]
        )
        for batch in batched(
            range(len(self.trees)),
            _count_top_trees_per_broadcast(self.parts, max_nodes * NODE_DTYPE.itemsize),
        ):
            parts_df = self.parts.filter(F.col("tree_no").between(batch[0], batch[-1]))
            nodes = _collect_nodes(parts_df.filter(is_top_tree))
            top_trees = {
                tree_no: replace(
                    self.trees[tree_no], nodes=nodes[tree_no][TOP_TREE_PART]
                )
                for tree_no in batch
            }
            yield top_trees, parts_df

    def depth(self) -> int:
        """Return the maximum depth across all trees."""
        return self.parts.agg(F.max(F.array_max("depth"))).first()[0]

    def importances(self) -> np.ndarray:
        """Return the normalised impurity decrease by feature and level (0 for numeric features)."""
        nodes_df = self.parts.selectExpr(
            "inline(arrays_zip(feature, is_level, threshold, gain))"
        )
        level = F.expr("IF(is_level, int(threshold), 0)")
        # Sum as decimals so the result does not depend on aggregation order.
        exact_sum = F.sum(F.col("gain").cast("decimal(28, 9)"))
        gains_df = nodes_df.filter("gain > 0").groupBy("feature", level).agg(exact_sum)
        gains = np.zeros((len(self.features), max(1, *self.trees[0].splitter.n_levels)))
        for feature, level, gain in gains_df.collect():
            gains[feature, level] = gain
        return gains / (gains.sum() or 1)

    def named_importances(
        self, level_names: Mapping[str, Sequence[str]]
    ) -> dict[str, float]:
        """Return `importances` keyed by numeric feature or indicator name, in matrix order."""
        return {
            name: importance
            for column, by_level in zip(self.features, self.importances().tolist())
            for name, importance in zip(level_names.get(column, [column]), by_level)
        }

    def node_table(
        self,
        spark: SparkSession,
        level_names: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Return the first tree down to depth 3. At node i, values <= threshold go to node 2i."""
        nodes = _collect_nodes(
            self.parts.filter(f"tree_no = 0 AND part = {TOP_TREE_PART}")
        )[0][TOP_TREE_PART]
        records, queue = [], [(1, 0)]
        for node_id, array_idx in queue:
            node = nodes[array_idx]
            name = None
            threshold = None
            if node["state"] == SPLIT and node["depth"] < MIN_TOP_TREE_DEPTH:
                queue += [
                    (2 * node_id, node["left"]),
                    (2 * node_id + 1, node["left"] + 1),
                ]
                name = self.features[node["feature"]]
                threshold = node["threshold"]
                if node["is_level"]:
                    name = level_names[name][int(threshold)]
                    threshold = 0.5
            counts = int(node["n0"]), int(node["n1"])
            records.append((node_id, node["depth"], name, threshold, *counts))
        return create_local_df(
            spark,
            records,
            "node_id int, depth int, feature string, threshold double,"
            " n_negative bigint, n_positive bigint",
        ).selectExpr(
            "*",
            "try_divide(2D * n_negative * n_positive, pow(n_negative + n_positive, 2)) AS gini",
        )

    def all_nodes(self, names: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
        """Return every node of every tree. `path` is T followed by L or R per step from the root.

        Values <= threshold go left. `names` maps a feature to its indicator names or display name.
        """
        display_names = [
            (names or {}).get(column, [column]) for column in self.features
        ]
        node_dfs = [
            build_node_table(*batch, self.lot_rows, display_names)
            for batch in self._groups()
        ]
        return reduce(DataFrame.union, node_dfs)

    def save(self, version: Version, name: str) -> None:
        version.write(name, self.parts)
        trees = [
            [tree.fold, tree.setting_no, asdict(tree.splitter)] for tree in self.trees
        ]
        version.notes[name] = {
            "features": self.features,
            "lot_rows": self.lot_rows,
            "trees": trees,
        }

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        metadata, trees = version.notes[name], []
        for fold, setting_no, splitter_kwargs in metadata["trees"]:
            splitter = _create_splitter(
                **{
                    **splitter_kwargs,
                    "setting": TreeSetting(**splitter_kwargs["setting"]),
                }
            )
            trees.append(Tree(fold, setting_no, splitter))
        return cls(
            metadata["features"], trees, metadata["lot_rows"], version.read(name)
        )


def _count_top_trees_per_broadcast(df: DataFrame, top_tree_bytes: int) -> int:
    """Return how many top trees of this size fit in one broadcast, with a minimum of one."""
    return max(1, broadcast_limit(df) // top_tree_bytes)


def _collect_nodes(parts_df: DataFrame) -> dict[int, dict[int, np.ndarray]]:
    """Collect the nodes to the driver, keyed by tree and part and sorted by tree number."""
    by_tree = defaultdict(dict)
    for tree_no, part, fields in iter_parts(parts_df.toArrow().to_batches()):
        by_tree[tree_no][part] = unpack_records(fields, NODE_DTYPE)
    return dict(sorted(by_tree.items()))
