"""A neighbor-preserving two-dimensional embedding of a whole table.

The first two principal components provide the global structure. Local structure is refined with
the forces of LargeVis (Tang et al., 2016) and UMAP (McInnes et al., 2018): true neighbors attract
and other points repel. Both forces are short-range, so the plane is partitioned into cells that are
optimized in parallel, with neighbors outside a cell held fixed. Each sweep partitions the plane at
a new angle.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, task_count
from holdshort.functions.scalars import DEFAULT_SEED, is_finite, quoted, sql_double
from holdshort.operators.blocks import group_indices_by_value
from holdshort.operators.cells import LARGEST_CELL, Cells, partition_groups_round_robin
from holdshort.operators.joins import Lookup
from holdshort.operators.kdtree import KdTree
from holdshort.operators.neighbors import build_neighbor_graph

_ROTATION_PER_SWEEP = math.radians(32)
# Fixed, rather than one per core, so that the layout is the same on every cluster.
_MIN_CELLS = 8
# Points repel within a tile, whose median radius is this many times the forces' range.
_TILE_SIZE, _TILE_RADIUS = 1024, 10
_EPOCHS, _REPELLERS, _REPULSION = 50, 16, 8


def neighbor_embedding(
    df: DataFrame,
    coordinates: Sequence[str],
    id_col: str,
    k: int = 15,
    n_sweeps: int = 2,
) -> DataFrame:
    """Add `x` and `y`. Duplicate points share a position; rows missing a coordinate get nulls."""
    valid_df = df.where(is_finite(*coordinates))
    points_df = checkpoint(
        valid_df.groupBy(*coordinates).agg(F.min(id_col).alias("point"))
    )
    n_points, principal_axes = _compute_principal_axes(points_df, coordinates)
    embedding_df = points_df.selectExpr("*", *principal_axes)
    if n_points > 2:
        graph_df = build_neighbor_graph(
            points_df, coordinates, k, ["point"], are_distinct=True
        )
        layout_df = graph_df.selectExpr(
            "point", "neighbors.point AS near", *principal_axes
        )
        for _ in range(n_sweeps):
            layout_df = _rotate_points(
                _run_sweep(checkpoint(layout_df), n_points), _ROTATION_PER_SWEEP
            )
        embedding_df = points_df.join(
            _rotate_points(layout_df, -n_sweeps * _ROTATION_PER_SWEEP), "point"
        )
    position_lookup = Lookup.of(embedding_df.select(*coordinates, "x", "y"))
    return position_lookup.attach(df, coordinates, id_col).select(*df.columns, "x", "y")


def _compute_principal_axes(
    points_df: DataFrame, coordinates: Sequence[str]
) -> tuple[int, list[str]]:
    """Return the point count and SQL projections onto the first two principal components."""
    d = len(coordinates)
    covariances = [F.covar_pop(a, b) for a, b in product(coordinates, repeat=2)]
    n, *moments = points_df.agg(
        F.count("*"), *map(F.avg, coordinates), *covariances
    ).first()
    # Round to float32 to mask summation-order differences, which the layout would amplify.
    moments = np.nan_to_num(np.array(moments, dtype=np.float32)).astype(float)
    axes = np.linalg.eigh(moments[d:].reshape(d, d))[1].T[::-1]
    centered = [
        f"({quoted(c)} - {sql_double(mean)})" for c, mean in zip(coordinates, moments)
    ]
    return n, [
        " + ".join(f"{value} * {sql_double(w)}" for value, w in zip(centered, axis))
        + f" AS {name}"
        for name, axis in zip("xy", axes)
    ]


def _rotate_points(layout_df: DataFrame, angle: float) -> DataFrame:
    cos = sql_double(math.cos(angle))
    sin = sql_double(math.sin(angle))
    rotation_exprs = {"x": f"{cos} * x - {sin} * y", "y": f"{sin} * x + {cos} * y"}
    return layout_df.withColumns(
        {name: F.expr(sql) for name, sql in rotation_exprs.items()}
    )


def _run_sweep(layout_df: DataFrame, n_points: int) -> DataFrame:
    members_df = Cells.fit(layout_df, ["x", "y"], "point", n_points, _MIN_CELLS).locate(
        layout_df
    )
    neighbors_df = members_df.selectExpr("_cell", "explode(near) AS point").distinct()
    positions_df = members_df.selectExpr("point", "x", "y", "_cell AS _home")
    anchors_df = (
        neighbors_df.join(positions_df, "point").where("_cell != _home").drop("_home")
    )
    n_tasks = task_count(layout_df.sparkSession, n_points, LARGEST_CELL)
    member_groups, anchor_groups = (
        partition_groups_round_robin(df, "_cell", n_tasks)
        for df in (members_df, anchors_df)
    )
    schema = "point bigint, near array<bigint>, x double, y double"
    return member_groups.cogroup(anchor_groups).applyInArrow(_optimize_cell, schema)


def _optimize_cell(members: pa.Table, anchors: pa.Table) -> pa.Table:
    members = members.sort_by("point")
    columns = ["point", "x", "y"]
    points_pdf = pd.concat([t.select(columns).to_pandas() for t in (members, anchors)])
    points_pdf = points_pdf.drop_duplicates("point").set_index("point")
    positions = (points_pdf["x"] + 1j * points_pdf["y"]).to_numpy()
    neighbors = points_pdf.index.get_indexer(
        members["near"].combine_chunks().flatten().to_numpy()
    )
    neighbors = neighbors.reshape(len(members), -1)

    cell_points = points_pdf.to_numpy()[: len(members)]
    for tile in group_indices_by_value(
        KdTree.build(cell_points, _TILE_SIZE, False).leaf_of(cell_points)
    ).values():
        positions[tile] = _optimize_tile(positions, tile, neighbors[tile])
    x = positions.real[: len(members)]
    y = positions.imag[: len(members)]
    return pa.table(
        {"point": members["point"], "near": members["near"], "x": x, "y": y}
    )


def _optimize_tile(
    positions: np.ndarray, tile: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    """Return the optimized positions of a tile's points as complex numbers."""
    global_idx, local_idx = np.unique(np.append(tile, neighbors), return_inverse=True)
    active = local_idx[: len(tile)]
    neighbors = local_idx[len(tile) :].reshape(neighbors.shape)
    centroid = positions[tile].mean()
    scale = np.median(np.abs(positions[tile] - centroid)) / _TILE_RADIUS or 1.0
    z = ((positions[global_idx] - centroid) / scale).astype(np.complex64)
    rank_weights = np.arange(1, neighbors.shape[1] + 1, dtype=np.float32) ** -0.5
    rng = np.random.default_rng(DEFAULT_SEED)
    for epoch in range(_EPOCHS):
        delta = z[neighbors] - z[active, None]
        attraction = delta * (
            rank_weights / rank_weights.sum() / (1 + delta.real**2 + delta.imag**2)
        )
        reaction = np.zeros_like(z)
        np.add.at(reaction, neighbors.ravel(), attraction.ravel())
        sample_delta = z[active, None] - rng.choice(
            z[active], (len(active), _REPELLERS)
        )
        sq_dist = sample_delta.real**2 + sample_delta.imag**2
        repulsion = _REPULSION * (
            sample_delta * (1 / ((0.05 + sq_dist) * (1 + sq_dist)))
        ).mean(axis=1)
        z[active] += (1 - epoch / _EPOCHS) * (
            attraction.sum(axis=1) - reaction[active] + repulsion
        )
    return centroid + scale * z[active].astype(complex)
