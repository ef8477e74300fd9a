"""Score rows by broadcasting the trees or, if they are too large, shuffling rows to subtrees."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, scratch_tables
from holdshort.models.base import with_outputs
from holdshort.models.tree_bins import as_values
from holdshort.models.tree_frontier import Tree
from holdshort.models.tree_growth import unpack_records, iter_parts, broadcast_trees
from holdshort.models.tree_nodes import (
    LEAF,
    NODE_DTYPE,
    OPEN,
    SPLIT,
    Router,
    route,
    route_top_levels,
)
from holdshort.models.tree_tallies import (
    compress_arrays,
    decompressed,
    downcast_counts,
    factorize_keys,
)
from holdshort.operators.blocks import (
    to_matrix,
    coalesce_blocks,
    group_indices_by_value,
)
from holdshort.operators.joins import salted_join

_PARTIAL_SCORE_SCHEMA = "_id bigint, setting_no bigint, share double"
_ROUTED_ROWS_SCHEMA = "tree_no int, part int, visitors binary"
_PACKED_SUBTREE_GROUP_SCHEMA = "tree_no int, part int, lot binary"


class _TreeScorer:
    """Scorer for one complete tree, built once per task and reused across batches."""

    def __init__(self, tree: Tree):
        self.setting_no = tree.setting_no
        self.exact = tree.splitter.setting.is_exact
        self._router = Router(tree.nodes, self.exact)
        self._votes = tree.splitter.votes(tree.nodes)
        is_shallow = self._router.is_shallow
        self._onward = self._router.onward if is_shallow else partial(route, tree.nodes)

    def votes(self, x: np.ndarray, columns: np.ndarray) -> np.ndarray:
        leaves = self._onward(x, self._router.top(columns), np.arange(len(x)))
        return self._votes.take(leaves, mode="wrap")


def score_by_broadcast(
    df: DataFrame, features: Sequence[str], trees: Mapping[int, Tree], n_settings: int
) -> DataFrame:
    """Add `setting_no` and `score` columns by broadcasting the complete trees."""
    get_trees = broadcast_trees(df.sparkSession, trees)
    scorers_by_fold = {}

    def score_batch(fold: int, x: np.ndarray) -> np.ndarray:
        get_values = cache(partial(as_values, x))
        totals = np.zeros((n_settings, len(x)))
        get_columns = cache(lambda exact: get_values(exact).T.copy())
        if fold not in scorers_by_fold:
            fold_trees = (tree for tree in get_trees().values() if tree.fold == fold)
            scorers_by_fold[fold] = [_TreeScorer(tree) for tree in fold_trees]
        for scorer in scorers_by_fold[fold]:
            totals[scorer.setting_no] += scorer.votes(
                get_values(scorer.exact), get_columns(scorer.exact)
            )
        return totals.T.clip(max=1)

    return with_outputs(df, features, score_batch, n_settings)


def score_by_shuffle(
    df: DataFrame,
    features: Sequence[str],
    groups: Iterable[tuple[Mapping[int, Tree], DataFrame]],
    subtree_group_rows: int,
    n_settings: int,
) -> DataFrame:
    """Add `setting_no` and `score` columns, scoring one group of trees at a time.

    Each of `groups` pairs the top trees (upper levels) with a DataFrame of their subtree groups.
    """
    distinct_df = df.select("fold", *features).distinct()
    sum_exprs = [
        f"least(sum(IF(setting_no = {i}, share, 0)), 1)" for i in range(n_settings)
    ]
    with scratch_tables(df.sparkSession) as materialize:
        distinct_df = materialize(
            distinct_df.withColumn("_id", F.monotonically_increasing_id())
        )
        partial_dfs = [
            materialize(
                _compute_partial_scores(
                    distinct_df, features, *group, subtree_group_rows
                )
            )
            for group in groups
        ]
        by_row = reduce(DataFrame.union, partial_dfs).groupBy("_id")
        scores_df = by_row.agg(F.expr(f"array({', '.join(sum_exprs)}) AS _scores"))
        lookup_df = checkpoint(distinct_df.join(scores_df, "_id").drop("_id"))
    hashed_df = df.withColumn("_hash", F.xxhash64(*df.columns))
    scored_df = salted_join(
        hashed_df, lookup_df, ["fold", *features], spread_by="_hash"
    )
    return scored_df.select(
        *df.columns, F.posexplode("_scores").alias("setting_no", "score")
    )


def _pack_subtree_group(tree: Tree, nodes: np.ndarray) -> bytes:
    """Serialize only what scoring needs from a subtree group: its split rules and leaf votes."""
    is_split = nodes["state"] == SPLIT
    splits = nodes.compress(is_split)
    rules = downcast_counts(splits["feature"]), splits["is_level"], splits["threshold"]
    structure = (
        is_split,
        downcast_counts(nodes["depth"]),
        np.diff(splits["left"], prepend=0),
    )
    leaf_votes = tree.splitter.votes(nodes.compress(~is_split))
    return compress_arrays(*map(np.ascontiguousarray, (*structure, *rules, leaf_votes)))


def _unpack_subtree_group(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a subtree group into a node array for routing and each node's vote."""
    is_split, depth, left_deltas, feature, is_categorical, threshold, leaf_votes = (
        decompressed(payload)
    )
    nodes = np.zeros(len(depth), NODE_DTYPE)
    votes = np.zeros(len(depth))
    nodes["state"], nodes["depth"], nodes["threshold"] = LEAF, depth, np.inf
    nodes["left"], votes[~is_split] = np.arange(len(nodes)), leaf_votes
    rules = {"feature": feature, "is_level": is_categorical, "threshold": threshold}
    split_ids = np.flatnonzero(is_split)
    for name, values in {
        "state": SPLIT,
        "left": np.cumsum(left_deltas),
        **rules,
    }.items():
        nodes[name][split_ids] = values
    return nodes, votes


def _delta_encode(ids: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive ids, which usually fit in one or two bytes."""
    deltas = np.diff(ids)
    return downcast_counts(deltas) if deltas.min(initial=0) >= 0 else deltas


def _sum_votes(
    votes: Iterable[tuple[Tree, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum votes by row id across consecutive trees with the same fold and setting."""
    for (_, setting_no), model_votes in groupby(
        votes, lambda entry: (entry[0].fold, entry[0].setting_no)
    ):
        for ids, scores in coalesce_blocks(entry[1:] for entry in model_votes):
            if len(ids):
                unique_ids, inverse = factorize_keys(ids)
                keys = {
                    "_id": unique_ids,
                    "setting_no": np.full(len(unique_ids), setting_no),
                }
                yield pa.record_batch({**keys, "share": np.bincount(inverse, scores)})


def _compute_partial_scores(
    df: DataFrame,
    features: Sequence[str],
    top_trees: Mapping[int, Tree],
    subtrees_df: DataFrame,
    subtree_group_rows: int,
) -> DataFrame:
    """Score rows that reach a top-tree leaf locally, and shuffle the rest to their subtree group.

    Shuffled rows are compressed in column-major order, with only the features their tree may use.
    """
    get_trees = broadcast_trees(df.sparkSession, top_trees)

    def to_block(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        x = to_matrix(batch[name] for name in features)
        return x, batch["_id"].to_numpy(), batch["fold"].to_numpy()

    def route_top_trees(
        batches: Iterator[pa.RecordBatch], to_subtrees: bool
    ) -> Iterator[tuple]:
        target_state = OPEN if to_subtrees else LEAF
        trees = {
            no: t
            for no, t in get_trees().items()
            if (t.nodes["state"] == target_state).any()
        }
        for matrix, all_ids, folds in coalesce_blocks(map(to_block, batches)):
            for fold, row_indices in group_indices_by_value(folds).items():
                get_values, ids = (
                    cache(partial(as_values, matrix[row_indices])),
                    all_ids[row_indices],
                )
                get_columns = cache(
                    lambda exact, get_values=get_values: get_values(exact).T.copy()
                )
                for tree_no, tree in trees.items():
                    if tree.fold == fold:
                        exact = tree.splitter.setting.is_exact
                        node_ids = route(
                            tree.nodes,
                            get_values(exact),
                            route_top_levels(tree.nodes, get_columns(exact)),
                        )
                        selected = np.flatnonzero(
                            (tree.nodes["state"] == target_state).take(node_ids)
                        )
                        arrays = (
                            array.take(selected, axis=0)
                            for array in (node_ids, get_values(exact), ids)
                        )
                        yield tree_no, tree, *arrays

    def score_top_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routed = route_top_trees(batches, to_subtrees=False)
        return _sum_votes(
            (t, ids, t.splitter.votes(t.nodes)[node_ids])
            for _, t, node_ids, _, ids in routed
        )

    def pack_routed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_no, tree, node_ids, x, ids in route_top_trees(
            batches, to_subtrees=True
        ):
            open_rank = (np.cumsum(tree.nodes["state"] == OPEN) - 1)[node_ids]
            group_ids = tree.lots(subtree_group_rows)
            root_ids = downcast_counts(
                np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
            )[open_rank]
            feature_values = x.take(tree.splitter.features, axis=1)
            by_group = group_indices_by_value(downcast_counts(group_ids)[open_rank])
            payloads = [
                compress_arrays(
                    root_ids[row_indices],
                    np.asfortranarray(feature_values.take(row_indices, axis=0)),
                    ids[row_indices[:1]],
                    _delta_encode(ids[row_indices]),
                )
                for row_indices in by_group.values()
            ]
            keys = {
                "tree_no": np.int32([tree_no] * len(by_group)),
                "part": np.int32(list(by_group)),
            }
            yield pa.record_batch({**keys, "visitors": pa.array(payloads, pa.binary())})

    def pack_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = get_trees()
        for tree_no, part, fields in iter_parts(batches):
            keys = {"tree_no": np.int32([tree_no]), "part": np.int32([part])}
            payload = _pack_subtree_group(
                trees[tree_no], unpack_records(fields, NODE_DTYPE)
            )
            yield pa.record_batch({**keys, "lot": [payload]})

    def iter_subtree_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield votes per subtree group. Each group sorts before its rows, so they can stream."""
        trees = get_trees()
        records = (record for batch in batches for record in batch.to_pylist())
        for (tree_no, _), group_records in groupby(
            records, itemgetter("tree_no", "part")
        ):
            tree, (nodes, votes) = trees[tree_no], _unpack_subtree_group(
                next(group_records)["lot"]
            )
            encoded_blocks = (
                decompressed(record["visitors"]) for record in group_records
            )
            blocks = (
                (*x, np.append(0, deltas.cumsum(dtype=int)) + first_id)
                for *x, first_id, deltas in encoded_blocks
            )
            for root_ids, feature_values, ids in coalesce_blocks(blocks):
                x = np.zeros((len(ids), len(features)), feature_values.dtype)
                x[:, tree.splitter.features] = feature_values
                yield tree, ids, votes.take(route(nodes, x, root_ids))

    def score_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_votes(iter_subtree_votes(batches))

    subtree_scores_df = (
        df.mapInArrow(pack_routed_rows, _ROUTED_ROWS_SCHEMA)
        .unionByName(
            subtrees_df.mapInArrow(pack_subtrees, _PACKED_SUBTREE_GROUP_SCHEMA),
            allowMissingColumns=True,
        )
        .repartition("tree_no", "part")
        .sortWithinPartitions("tree_no", "part", F.col("visitors").isNotNull())
        .mapInArrow(score_subtrees, _PARTIAL_SCORE_SCHEMA)
    )
    scores_df = df.mapInArrow(score_top_trees, _PARTIAL_SCORE_SCHEMA).union(
        subtree_scores_df
    )
    return scores_df.groupBy("_id", "setting_no").agg(F.sum("share").alias("share"))
