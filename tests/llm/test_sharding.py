"""Tests for shuffled sharding. All texts are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdshort.cluster import create_local_df
from holdshort.llm.queries import shuffled_shards
from holdshort.llm.sharding import FeistelPermutation, RoundRobinSharder
from tests.helpers import assert_rows, get_data_dir, records, session_setting
from tests.llm.helpers import make_documents, get_physical_plan, make_random_text


def assert_round_robin(assignments, n_shards):
    assert sorted(slot * n_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )
    assert all(0 <= shard < n_shards for shard, _ in assignments)


@settings(deadline=None)
@given(size=st.integers(0, 5000), seed=st.integers(-(2**62), 2**62))
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    permuted = permutation.forward(indices)
    assert (np.sort(permuted) == indices).all() and (
        permutation.inverse(permuted) == indices
    ).all()


def test_locate_scales_to_a_trillion_rows_without_lookup_table():
    sharder = RoundRobinSharder(1000)
    n_rows = 10**12 + 7
    row_numbers = np.arange(10**12 - 50_000, 10**12)
    shards, slots = sharder.locate(row_numbers, n_rows)
    assert (sharder.row_numbers(shards, slots, n_rows) == row_numbers).all()
    assert np.quantile(slots / 1e9, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.02
    for out_of_range in (-1, n_rows):
        with pytest.raises(ValueError):
            sharder.locate([out_of_range], n_rows)


def test_permuted_positions_are_uniform_across_seeds():
    positions = np.array(
        [FeistelPermutation(5, seed).forward(range(5)) for seed in range(1000)]
    )
    assert all(
        150 < n < 250
        for row_positions in positions.T
        for n in np.bincount(row_positions)
    )


def test_assign_matches_locate_for_rows_ranked_by_key(spark, many_partitions):
    sharder = RoundRobinSharder(7, key="id", seed=5)
    df = spark.range(-3000, 3000, 3)
    shards, slots = sharder.locate(np.arange(2000), 2000)
    expected = list(zip(range(-3000, 3000, 3), shards.tolist(), slots.tolist()))
    assert_rows(sharder.assign(df.repartition(5)), expected)
    reseeded = records(RoundRobinSharder(7, key="id", seed=6).assign(df))
    assert len(set(reseeded) & set(expected)) < 10


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(
    spark, no_broadcasts
):
    texts = [None, "", "x" * 3_000_000, *(make_random_text(i, 3) for i in range(600))]
    rows = [(i, text, "a", "b", "old") for i, text in enumerate(texts)]
    rows += [rows[5]] * 300 + [(5, "another", None, "b", None)]
    rows += [(None, text, "a", "b", "old") for text in (None, None, "no id")]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, row string, key string, slot string"
    )
    actual = records(RoundRobinSharder(8).assign(docs_df))
    assert Counter(row[:4] for row in actual) == Counter(row[:4] for row in rows)
    assert_round_robin([row[4:] for row in actual], 8)
    assert Counter(
        records(RoundRobinSharder(8).assign(docs_df.repartition(7)))
    ) == Counter(actual)


def test_assign_in_storage_order_avoids_shuffle(spark, tmp_path):
    rows = [
        (-i if i % 3 else None, make_random_text(i, 9) if i % 7 else None)
        for i in range(900)
    ]
    table = create_local_df(spark, rows, "row long, path string").toArrow()
    for name, start, length in [("a", 0, 700), ("b", 700, 0), ("c", 700, 200)]:
        pq.write_table(
            table.slice(start, length), tmp_path / f"{name}.parquet", row_group_size=50
        )
    sharder = RoundRobinSharder(7, key=None)
    expected = [
        (*row, *assignment)
        for row, *assignment in zip(rows, *sharder.locate(range(900), 900))
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "8192"):
        assigned_df = sharder.assign(spark.read.parquet(str(tmp_path)))
        assert "Exchange hash" not in get_physical_plan(assigned_df)
        assert_rows(
            assigned_df,
            [(*row, int(shard), int(slot)) for *row, shard, slot in expected],
        )
    assert sharder.assign(spark.read.parquet(f"{tmp_path}/b.parquet")).isEmpty()
    with pytest.raises(ValueError, match="filtered"):
        sharder.assign(spark.read.parquet(str(tmp_path)).dropna())


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    texts = [make_random_text(i, 5) for i in range(1001)]
    written_df = RoundRobinSharder(3).write(
        make_documents(spark, texts), f"{tmp_path}/shards", rows_per_file=100
    )
    assert_rows(written_df.select("doc_id", "text"), enumerate(texts))
    for shard, size in enumerate([334, 334, 333]):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in paths]
        assert sum(slots, []) == list(range(size)) and max(map(len, slots)) <= 100


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    written_df = RoundRobinSharder(8).write(
        make_documents(spark, ["same"] * n_rows), f"{tmp_path}/shards"
    )
    assert_rows(
        written_df.select("shard", "slot"), [(shard, 0) for shard in range(n_rows)]
    )


def test_shuffled_shards_writes_every_document_intact(spark):
    data_dir = get_data_dir("sf0.01")
    source_docs = records(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in source_docs]
    manifest_df = shuffled_shards(spark, data_dir)
    expected = [
        (doc_id, len(b) + 1, zlib.crc32(b), "rows", None) for doc_id, b in encoded_docs
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)
    assert_round_robin(records(manifest_df.select("shard", "slot")), 8)
