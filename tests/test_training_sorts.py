"""Tests that training data preparation avoids unnecessary sorts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from holdshort.functions.scalars import DEFAULT_SEED, seeded_hash
from holdshort.operators.blocks import pack_blocks
from holdshort.operators.folds import shuffled_folds


def test_unordered_blocks_include_all_rows_without_sorting(spark, capsys):
    with pack_blocks(
        spark.range(1000), ["id"], F.xxhash64("id"), 3, in_order=False
    ) as blocks:
        assert blocks.sum(lambda ids: ids.sum()) == sum(range(1000))
        blocks.table.explain()
    assert "Sort" not in capsys.readouterr().out


def test_folds_from_single_sort_key_match_stratified_window(spark, many_partitions):
    df = spark.range(1000).selectExpr("id", "int(id % 6 - 2) AS y")
    window = Window.partitionBy("y").orderBy(seeded_hash("fold", DEFAULT_SEED, "id"))
    expected_df = df.withColumn("fold", (F.row_number().over(window) - 1) % 5)
    assert sorted(shuffled_folds(df, "id", "y").rows.collect()) == sorted(
        expected_df.collect()
    )
