"""Train many trees at once on Spark, following PLANET (Panda et al., 2009).

The upper part of each tree, the top tree, grows level by level: tasks build histograms by node,
feature and bin, a shuffle sums them, and only the chosen splits return to the driver. When it
reduces shuffle size, small nodes are instead assigned to subtree groups of bounded size. One more
shuffle co-locates each group's rows, and its subtrees are trained locally to their full depth.

All shuffled and stored data is a table of tree_no, part and arrays.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, task_count
from holdshort.models.tree_frontier import SplitResponse, Frontier, SplitRequest, Tree
from holdshort.models.tree_nodes import Rows, SplitResult
from holdshort.models.tree_tallies import (
    EMPTY_TALLY,
    Tally,
    SparseTallyAccumulator,
    compress_arrays,
    decompressed,
    downcast_counts,
)
from holdshort.models.tree_visits import (
    TrainingBlock,
    PrunedTraversal,
    create_aggregator,
)
from holdshort.operators.blocks import (
    ROWS_PER_TASK,
    Blocks,
    to_list_array,
    coalesce_blocks,
    group_indices_by_value,
    unpacked,
)
from holdshort.operators.joins import broadcast_limit

# The part number of the top tree; subtree groups are numbered from 0.
TOP_TREE_PART = -1

_MAX_SUBTREE_GROUP_ROWS = 200_000
_MAX_KEYS_PER_PASS = 2**24
_KEYS_PER_REDUCER = 2**18
_BYTES_PER_KEY = 16
_BATCH_BYTES = 2**20
_SQL_TYPES = {
    "?": "boolean",
    "b": "byte",
    "i": "int",
    "l": "long",
    "q": "long",
    "d": "double",
}
_SHUFFLE_SCHEMA = "tree_no long, part long, n_rows long, arrays binary"
_SPLIT_RESPONSE_SCHEMA = (
    "tree_no long, part long, verdict binary, bequest binary, n_rows long, n_bytes long"
)


def build_parts_schema(**element_types: str) -> str:
    """Return the DDL schema of a parts table with array columns of the given element types."""
    return ", ".join(
        [
            "tree_no int, part int",
            *(f"`{n}` array<{t}>" for n, t in element_types.items()),
        ]
    )


def build_records_schema(dtype: np.dtype) -> str:
    """Return the DDL schema of a parts table that holds NumPy records."""
    return build_parts_schema(
        **{name: _SQL_TYPES[dtype[name].char] for name in dtype.names}
    )


def pack_arrays_by_part(
    tree_no: int, part_ids: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Group the arrays' rows by `part_ids` into a record batch with one row per part."""
    order = np.argsort(part_ids, kind="stable")
    unique_ids, sizes = np.unique(part_ids, return_counts=True)
    list_columns = {
        name: to_list_array(sizes * array[:1].size, array.take(order, axis=0).ravel())
        for name, array in arrays.items()
    }
    keys = {
        "tree_no": np.full(len(unique_ids), tree_no, np.int32),
        "part": unique_ids.astype(np.int32),
    }
    return pa.record_batch({**keys, **list_columns})


def pack_records(tree_no: int, part: int, records: np.ndarray) -> pa.RecordBatch:
    """Pack NumPy records into a single part."""
    fields = {name: records[name] for name in records.dtype.names}
    return pack_arrays_by_part(tree_no, np.full(len(records), part), **fields)


def iter_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, dict]]:
    """Yield the tree_no, part and non-null arrays of each row."""
    for batch in batches:
        list_columns = {
            f.name: batch[f.name] for f in batch.schema if pa.types.is_nested(f.type)
        }
        for i, key in enumerate(
            zip(batch["tree_no"].to_pylist(), batch["part"].to_pylist())
        ):
            cells = {name: column[i].values for name, column in list_columns.items()}
            yield *key, {
                name: np.asarray(c) for name, c in cells.items() if c is not None
            }


def unpack_records(fields: Mapping[str, np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Rebuild the NumPy records packed by `pack_records`."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def broadcast_trees(
    spark: SparkSession, trees: Mapping[int, Tree]
) -> Callable[[], dict[int, Tree]]:
    """Broadcast the trees' nodes and return a function that rebuilds the trees in a task."""
    broadcast_nodes = spark.sparkContext.broadcast(
        {tree_no: tree.nodes for tree_no, tree in trees.items()}
    )
    tree_metadata = {
        tree_no: replace(tree, nodes=None) for tree_no, tree in trees.items()
    }
    return lambda: {
        tree_no: replace(tree, nodes=broadcast_nodes.value[tree_no])
        for tree_no, tree in tree_metadata.items()
    }


def grow_trees(
    blocks: Blocks, initial_trees: Mapping[int, Tree], lot_rows: int
) -> DataFrame:
    """Train the trees and return their checkpointed nodes, one part per top tree or subtree group.

    A subtree group's nodes start with its roots, ordered by their node ids in the top tree.
    """
    frontiers = {
        tree_no: Frontier(initial_tree, lot_rows)
        for tree_no, initial_tree in initial_trees.items()
    }
    trees = {tree_no: frontier.tree for tree_no, frontier in frontiers.items()}
    while requests := _plan_next_pass(frontiers, broadcast_limit(blocks.table)):
        responses = _run_split_pass(
            blocks, {tree_no: trees[tree_no] for tree_no in requests}, requests
        )
        for tree_no, request in requests.items():
            frontiers[tree_no].enter(request, responses[tree_no])

    top_trees = pa.Table.from_batches(
        [
            pack_records(tree_no, TOP_TREE_PART, tree.nodes)
            for tree_no, tree in trees.items()
        ]
    )
    parts_df = blocks.table.sparkSession.createDataFrame(top_trees.combine_chunks())
    if unfinished := {
        tree_no: tree for tree_no, tree in trees.items() if len(tree.open_ids())
    }:
        parts_df = parts_df.union(
            _grow_subtrees(blocks, unfinished, lot_rows, parts_df.schema.toDDL())
        )
    return checkpoint(parts_df)


def get_max_subtree_rows(n_rows: int) -> int:
    """Return the row limit for training a subtree in one task: a capped fraction of the table."""
    return int(np.clip(n_rows // 6, 1, _MAX_SUBTREE_GROUP_ROWS))


def _with_batched_output(
    make_records: Callable[..., Iterator[dict]],
) -> Callable[..., Iterator]:
    """Wrap a record generator so that it yields Arrow batches of bounded size."""

    def make_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in make_records(batches):
            buffer.append(record)
            n_bytes += sum(
                len(value) for value in record.values() if isinstance(value, bytes)
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return make_batches


def _plan_next_pass(
    frontiers: Mapping[int, Frontier], cache_bytes: int
) -> dict[int, SplitRequest]:
    """Select requests up to a task's key budget, limiting cached histograms to `cache_bytes`."""
    requests, remaining_keys = {}, _MAX_KEYS_PER_PASS
    for tree_no, frontier in frontiers.items():
        if remaining_keys > 0 and (request := frontier.request(remaining_keys)).n_keys:
            remaining_keys -= request.n_keys
            if frontier.tree.splitter.setting.is_binned:
                cache_bytes -= _BYTES_PER_KEY * request.n_keys
                request = request._replace(bequeaths=cache_bytes >= 0)
            requests[tree_no] = request
        frontier.forget_bequest()
    return requests


def _get_reducer_node_range(request: SplitRequest, part: int = 0) -> range:
    """Return the node positions assigned to one reducer, keeping sibling pairs together."""
    n_nodes = 2 * max(1, _KEYS_PER_REDUCER // request.keys_per_node // 2)
    return range(part * n_nodes, (part + 1) * n_nodes)


def _twins(
    trees: Mapping[int, Tree], requests: Mapping[int, SplitRequest]
) -> dict[int, list[int]]:
    """Group trees that request identical histograms, keyed by each group's first tree number."""
    groups = defaultdict(list)
    for tree_no, request in requests.items():
        groups[request.identity(trees[tree_no])].append(tree_no)
    return {tree_nos[0]: tree_nos for tree_nos in groups.values()}


def _with_random_thresholds(
    blocks: Blocks,
    get_trees: Callable[[], dict[int, Tree]],
    requests: Mapping[int, SplitRequest],
) -> dict[int, SplitRequest]:
    """Return extra-trees requests with thresholds sampled from each node's actual value range."""
    tree_groups = _twins(get_trees(), requests)
    ids_by_tree = {tree_no: requests[tree_no].ids for tree_no in tree_groups}
    traversals = []

    def compute_ranges(*arrays: np.ndarray) -> list[np.ndarray]:
        if not traversals:
            trees = get_trees()
            traversals.extend(
                PrunedTraversal(trees[tree_no], node_ids)
                for tree_no, node_ids in ids_by_tree.items()
            )
        block = TrainingBlock(*arrays)
        return [traversal.ranges(block) for traversal in traversals]

    trees, updated_requests = get_trees(), {}
    for tree_no, ranges in zip(ids_by_tree, blocks.reduce(compute_ranges, np.minimum)):
        cuts = trees[tree_no].splitter.draw_within(
            trees[tree_no].nodes[ids_by_tree[tree_no]], ranges
        )
        updated_requests |= {
            member_no: requests[member_no]._replace(cuts=cuts)
            for member_no in tree_groups[tree_no]
        }
    return updated_requests


def _run_split_pass(
    blocks: Blocks, trees: Mapping[int, Tree], requests: dict[int, SplitRequest]
) -> Mapping[int, list[SplitResponse]]:
    """Run one pass over the rows to choose splits or refine cuts for all requested nodes."""
    spark = blocks.table.sparkSession
    get_trees = broadcast_trees(spark, trees)
    random_requests = {
        tree_no: r
        for tree_no, r in requests.items()
        if trees[tree_no].splitter.setting.random_thresholds
    }
    if random_requests:
        requests = requests | _with_random_thresholds(
            blocks, get_trees, random_requests
        )
    tree_groups = _twins(trees, requests)
    unique_requests = {
        tree_no: requests[tree_no]._replace(inherited=EMPTY_TALLY)
        for tree_no in tree_groups
    }

    @_with_batched_output
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task_trees = get_trees()
        aggregators = {
            tree_no: create_aggregator(task_trees[tree_no], request)
            for tree_no, request in unique_requests.items()
        }
        for arrays in unpacked(batches):
            block = TrainingBlock(*arrays)
            for agg in aggregators.values():
                agg.add(block)
        aggregators = {
            tree_no: agg for tree_no, agg in aggregators.items() if agg.n_rows
        }
        n_rows = {tree_no: agg.n_rows for tree_no, agg in aggregators.items()}
        for tree_no, agg in aggregators.items():
            tally = agg.total()
            keys_per_part = (
                len(_get_reducer_node_range(unique_requests[tree_no]))
                * unique_requests[tree_no].keys_per_node
            )
            for part in np.flatnonzero(
                np.bincount(tally.keys // keys_per_part)
            ).tolist():
                packed = tally.between(
                    part * keys_per_part, (part + 1) * keys_per_part
                ).packed()
                shared_fields = {
                    "part": part,
                    "n_rows": n_rows.pop(tree_no, 0),
                    "arrays": packed,
                }
                yield from (
                    {"tree_no": member_no, **shared_fields}
                    for member_no in tree_groups[tree_no]
                )

    @_with_batched_output
    def choose_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task_trees = get_trees()
        accumulators = defaultdict(SparseTallyAccumulator)
        costs = defaultdict(Counter)
        for batch in batches:
            for tree_no, part, n_rows, packed in zip(*batch.to_pydict().values()):
                accumulators[tree_no, part].add(Tally.unpacked(packed))
                costs[tree_no, part].update(n_rows=n_rows, n_bytes=len(packed))
        for (tree_no, part), acc in accumulators.items():
            tree = task_trees[tree_no]
            request = requests[tree_no]
            reusable_tally = EMPTY_TALLY
            tally = request.completed(
                tree, acc.total(), _get_reducer_node_range(request, part)
            )
            nodes = tree.nodes[request.ids]
            split_result = tree.splitter.decide(nodes, tally, tree.bins, request.cuts)
            if request.bequeaths:
                reusable_tally = tree.splitter.heritable(nodes, tally, tree.bins)
            packed = {
                "verdict": compress_arrays(*split_result),
                "bequest": reusable_tally.packed(),
            }
            yield {"tree_no": tree_no, "part": part, **packed, **costs[tree_no, part]}

    n_reducers = sum(
        1 + (len(r.ids) - 1) // len(_get_reducer_node_range(r))
        for r in requests.values()
    )
    splits_df = (
        blocks.table.mapInArrow(build_histograms, _SHUFFLE_SCHEMA)
        .repartitionById(
            min(n_reducers, task_count(spark)), F.expr("int(tree_no + part)")
        )
        .mapInArrow(choose_splits, _SPLIT_RESPONSE_SCHEMA)
    )
    responses = defaultdict(list)
    columns = splits_df.toArrow().sort_by("part").to_pydict()
    for tree_no, _, split_result, reusable_tally, *costs in zip(*columns.values()):
        responses[tree_no].append(
            SplitResponse(
                SplitResult(*decompressed(split_result)),
                Tally.unpacked(reusable_tally),
                *costs,
            )
        )
    return responses


def _grow_subtrees(
    blocks: Blocks, trees: Mapping[int, Tree], lot_rows: int, schema: str
) -> DataFrame:
    """Train subtrees from the open nodes, shuffling only the features that each tree may use."""
    get_trees = broadcast_trees(blocks.table.sparkSession, trees)

    @_with_batched_output
    def partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        top_trees = [
            (tree_no, PrunedTraversal(t, t.open_ids()), t.lots(lot_rows))
            for tree_no, t in get_trees().items()
        ]
        for arrays in coalesce_blocks(unpacked(batches)):
            block = TrainingBlock(*arrays)
            for tree_no, traversal, group_ids in top_trees:
                rows = traversal.rows(block)
                for group_id, row_indices in group_indices_by_value(
                    downcast_counts(group_ids)[rows.place]
                ).items():
                    positions, values, label, weight = (
                        array.take(row_indices, axis=0) for array in rows
                    )
                    root_indices = downcast_counts(
                        positions - np.searchsorted(group_ids, group_id)
                    )
                    packed = compress_arrays(
                        root_indices,
                        np.asfortranarray(values),
                        label,
                        downcast_counts(weight),
                    )
                    yield {
                        "tree_no": tree_no,
                        "part": int(group_id),
                        "n_rows": len(row_indices),
                        "arrays": packed,
                    }

    def grow_subtree_group(table: pa.Table) -> pa.Table:
        tree_no = table["tree_no"][0].as_py()
        group_id = table["part"][0].as_py()
        tree = get_trees()[tree_no]
        chunks = map(decompressed, table["arrays"].to_pylist())
        root_indices, selected_values, label, weight = map(np.concatenate, zip(*chunks))
        values = np.zeros(
            (len(root_indices), len(tree.splitter.n_levels)), selected_values.dtype
        )
        values[:, tree.splitter.features] = selected_values
        roots = tree.nodes[tree.open_ids()[tree.lots(lot_rows) == group_id]]
        rows = Rows(root_indices.astype(int), values, label, weight)
        return pa.table(
            pack_records(
                tree_no, group_id, tree.splitter.finish(roots, rows, tree.bins)
            )
        )

    n_shuffled = sum(tree.sizes(tree.open_ids()).sum() for tree in trees.values())
    n_tasks = task_count(blocks.table.sparkSession, n_shuffled, 2 * ROWS_PER_TASK)
    return (
        blocks.table.mapInArrow(partition_rows, _SHUFFLE_SCHEMA)
        .selectExpr("*", f"int((tree_no + part) % {n_tasks}) AS task")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tree_no", "part")
        .applyInArrow(grow_subtree_group, schema)
    )
