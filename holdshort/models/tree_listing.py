"""Flatten trained trees to one row per node. Each subtree group is processed where it is stored."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdshort.models.tree_frontier import Tree
from holdshort.models.tree_growth import (
    TOP_TREE_PART,
    unpack_records,
    iter_parts,
    broadcast_trees,
)
from holdshort.models.tree_nodes import NODE_DTYPE, OPEN, SPLIT

NODE_SCHEMA = (
    "tree_no int, path string, depth int, feature string, threshold double,"
    " n_negative bigint, n_positive bigint"
)


def _paths(nodes: np.ndarray, root_paths: Sequence[str]) -> np.ndarray:
    paths = np.empty(len(nodes), object)
    node_ids = np.arange(len(root_paths))
    paths[node_ids] = root_paths
    while len(node_ids := node_ids[nodes["state"][node_ids] == SPLIT]):
        left = nodes["left"][node_ids]
        paths[left], paths[left + 1] = paths[node_ids] + "L", paths[node_ids] + "R"
        node_ids = np.append(left, left + 1)
    return paths


def build_node_table(
    top_trees: Mapping[int, Tree],
    parts_df: DataFrame,
    max_subtree_rows: int,
    feature_names: Sequence[Sequence[str]],
) -> DataFrame:
    """Return one row per node. `feature_names` lists each feature's name or its indicator names."""
    get_trees = broadcast_trees(parts_df.sparkSession, top_trees)
    all_names = [name for names in feature_names for name in names]
    name_offsets = np.cumsum([0, *map(len, feature_names)])

    def flatten_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = get_trees()
        for tree_no, part, fields in iter_parts(batches):
            top_tree = trees[tree_no]
            nodes = unpack_records(fields, NODE_DTYPE)
            root_paths = ["T"]
            if part != TOP_TREE_PART:
                root_paths = _paths(top_tree.nodes, root_paths)[
                    top_tree.open_ids()[top_tree.lots(max_subtree_rows) == part]
                ]
            is_decided = nodes["state"] != OPEN
            paths = _paths(nodes, root_paths)[is_decided]
            nodes = nodes[is_decided]
            is_leaf = nodes["state"] != SPLIT
            category_indices = np.where(
                nodes["is_level"] & ~is_leaf, nodes["threshold"], 0
            ).astype(int)
            name_indices = pa.array(
                name_offsets[nodes["feature"]] + category_indices, mask=is_leaf
            )
            threshold = np.where(nodes["is_level"], 0.5, nodes["threshold"])
            yield pa.record_batch(
                {
                    "tree_no": np.full(len(nodes), tree_no, np.int32),
                    "path": pa.array(paths, pa.string()),
                    "depth": nodes["depth"].copy(),
                    "feature": pa.array(all_names).take(name_indices),
                    "threshold": pa.array(threshold, mask=is_leaf),
                    "n_negative": nodes["n0"].astype(np.int64),
                    "n_positive": nodes["n1"].astype(np.int64),
                }
            )

    return parts_df.mapInArrow(flatten_nodes, NODE_SCHEMA)
