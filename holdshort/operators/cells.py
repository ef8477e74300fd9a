"""Spatial partitioning of points into compact cells with roughly equal row counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from holdshort.cluster import MaterializeFn, checkpoint, task_count
from holdshort.functions.scalars import DEFAULT_SEED, seeded_uniform
from holdshort.operators.blocks import to_matrix
from holdshort.operators.kdtree import KdTree

SMALLEST_CELL, LARGEST_CELL = 512, 100_000
MAX_SAMPLE = 2_000_000

_SAMPLES_PER_CELL = 64


@dataclass(frozen=True)
class Cells:
    """A spatial partitioning in which each cell is a leaf of a k-d tree."""

    coordinates: Sequence[str]
    tree: KdTree

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        coordinates: Sequence[str],
        id_col: str,
        n_points: int,
        least_cells: int | None = None,
    ) -> "Cells":
        """Fit cell boundaries on a sample, with at least one cell per core by default.

        If the sample is too large to collect, build coarse cells from a smaller sample, then
        refine them one batch at a time.
        """
        least_cells = least_cells or task_count(points_df.sparkSession)
        cell_size = float(
            np.clip(1.25 * n_points / least_cells, SMALLEST_CELL, LARGEST_CELL)
        )
        fraction = _SAMPLES_PER_CELL / cell_size
        n_batches = max(1, math.ceil(fraction * n_points / MAX_SAMPLE))

        def sample(fraction: float) -> DataFrame:
            sample_df = points_df.filter(
                seeded_uniform("cells", DEFAULT_SEED, id_col) < fraction
            )
            return sample_df.select(*coordinates)

        matrix = to_matrix(sample(fraction / n_batches).toArrow().columns)
        tree = KdTree.build(matrix, _SAMPLES_PER_CELL, is_sample=True)
        if n_batches > 1:
            assigned_df = cls(coordinates, tree).locate(sample(fraction))
            for batch in range(n_batches):
                batch_df = assigned_df.filter(
                    f"pmod(hash(_cell), {n_batches}) = {batch}"
                ).drop("_cell")
                tree = tree.refined(
                    to_matrix(batch_df.toArrow().columns), _SAMPLES_PER_CELL
                )
        return cls(coordinates, tree)

    def locate(self, rows: DataFrame, store: MaterializeFn = checkpoint) -> DataFrame:
        """Add each row's `_cell` ID and materialize the result with `store`."""
        tree = self.tree

        @F.arrow_udf("int")
        def get_cell_id(*columns: pa.Array) -> pa.Array:
            points = to_matrix(columns)
            if not np.isfinite(points).all():
                raise ValueError("Coordinates must be finite.")
            return pa.array(tree.leaf_of(points), pa.int32())

        return store(rows.withColumn("_cell", get_cell_id(*self.coordinates)))


def partition_groups_round_robin(
    rows: DataFrame, group_col: str, n_tasks: int
) -> GroupedData:
    """Partition integer-keyed groups round-robin; hashing so few keys would leave tasks idle."""
    # `toDF` assigns new attribute IDs, which are needed to cogroup a DataFrame with itself.
    keyed_df = rows.toDF(*rows.columns).selectExpr(
        "*", f"{group_col} % {n_tasks} AS _task"
    )
    return keyed_df.repartitionById(n_tasks, "_task").groupBy("_task", group_col)
