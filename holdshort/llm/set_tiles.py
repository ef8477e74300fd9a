"""Find edges within families of highly similar sets, such as pages built from one template.

Candidate filtering cannot separate these sets, and enumerating their pairs would shuffle one row
per pair. Instead, each family is split into blocks of bounded size, and a task computes the
intersection sizes for a tile (a pair of blocks) by matrix multiplication. Each tile emits only a
spanning forest of the edges it finds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.joins import Lookup

_SETS_PER_BLOCK = 2048
_ELEMENTS_PER_BLOCK = 2**20
_ELEMENTS_AT_ONCE = 1024


def find_spanning_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return doc_id edges (a, b) that preserve the connectivity of the full similarity graph.

    `sets` has the columns (family, doc_id, component, elements).
    """
    n_blocks = F.greatest(
        F.count("*") / _SETS_PER_BLOCK, F.sum("size") / _ELEMENTS_PER_BLOCK
    )
    with_size = sets.withColumn("size", F.size("elements"))
    block_counts = Lookup.of(
        with_size.groupBy("family").agg(F.ceil(n_blocks).alias("n_blocks"))
    )
    tiled = (
        block_counts.attach(sets, ["family"], "doc_id")
        .selectExpr("*", "pmod(hash(doc_id), n_blocks) AS block")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .selectExpr(
            "* EXCEPT (n_blocks, other)", "sort_array(array(block, other)) AS tile"
        )
    )

    def find_tile_edges(
        group_key: tuple[pa.Scalar, pa.Scalar], table: pa.Table
    ) -> pa.Table:
        elements = table["elements"].combine_chunks()
        block_ids = table["block"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == block_id) for block_id in group_key[1].as_py()
        )
        sizes = elements.value_lengths().to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(elements.take(left), elements.take(right))
        labels = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        edges = [np.empty((2, 0), int)]
        for row, n_shared in zip(left, overlaps):
            similar = right[
                100 * n_shared >= min_percent * (sizes[row] + sizes[right] - n_shared)
            ]
            if len(unconnected := similar[labels[similar] != labels[row]]):
                merged_labels, first_indices = np.unique(
                    labels[unconnected], return_index=True
                )
                edges.append(
                    [np.full(len(first_indices), row), unconnected[first_indices]]
                )
                labels[np.isin(labels, merged_labels)] = labels[row]
        return pa.table(
            [table["doc_id"].take(endpoints) for endpoints in np.hstack(edges)],
            names=["a", "b"],
        )

    # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing.
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiled.repartition(n_partitions, "family", "tile").groupBy("family", "tile")
    return tiles.applyInArrow(
        find_tile_edges, sets.selectExpr("doc_id AS a", "doc_id AS b").schema
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in `left` and `right`."""
    values, first_indices, counts = np.unique(
        left.flatten(), return_index=True, return_counts=True
    )
    is_shared = np.isin(values, right.flatten())
    # Sort by frequency, then first occurrence, so that a chunk of rare elements spans only a few
    # sets and its matrix product stays small.
    shared = pa.array(
        values[is_shared][np.lexsort([first_indices[is_shared], counts[is_shared]])]
    )
    coo_indices = []
    for sets in (left, right):
        col_idx = pc.index_in(sets.flatten(), shared).fill_null(-1).to_numpy()
        order = np.argsort(col_idx)
        coo_indices.append(
            (sets.value_parent_indices().to_numpy()[order], col_idx[order])
        )

    def build_incidence_matrix(
        start: int, row_idx: np.ndarray, col_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunk = slice(*np.searchsorted(col_idx, [start, start + _ELEMENTS_AT_ONCE]))
        active_rows, local_row_idx = np.unique(row_idx[chunk], return_inverse=True)
        matrix = np.zeros((len(active_rows), _ELEMENTS_AT_ONCE), np.float32)
        matrix[local_row_idx, col_idx[chunk] - start] = 1
        return active_rows, matrix

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _ELEMENTS_AT_ONCE):
        (rows, a), (columns, b) = (
            build_incidence_matrix(start, *indices) for indices in coo_indices
        )
        overlaps[np.ix_(rows, columns)] += a @ b.T
    return overlaps
