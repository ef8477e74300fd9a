"""SMOTE (Chawla et al., 2002): oversample the minority class by interpolating neighbours."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df, task_count
from holdshort.functions.scalars import (
    DEFAULT_SEED,
    quoted,
    seeded_uniform,
    seeded_hash,
    recode,
)
from holdshort.operators.blocks import ROWS_PER_TASK
from holdshort.operators.joins import Lookup
from holdshort.operators.neighbors import nearest_neighbors, exclude_self_match
from holdshort.operators.ordering import add_row_numbers


def generate_synthetic_rows(
    rows: DataFrame,
    features: Sequence[str],
    class_sizes: Mapping[int, Sequence[int]],
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the synthetic minority-class rows needed to balance each training set.

    `rows` has row_id, a 0/1 label and `trains`, a bitmask of the training sets containing the row.
    `class_sizes` maps each set's bit to its two class counts. All sets share one neighbour search,
    which only matches rows within the same set. Sets with fewer than two minority rows are skipped.
    """
    feature_ddl = ", ".join(f"{quoted(name)} double" for name in features)
    synthetic_dfs = [
        create_local_df(
            rows.sparkSession,
            [],
            "trains int, synthetic_no bigint, label int, base_id bigint, neighbor_id bigint,"
            f" gap double, {feature_ddl}",
        )
    ]
    for label in (0, 1):
        synthetic_counts = {
            bit: sizes[1 - label] - sizes[label]
            for bit, sizes in class_sizes.items()
            if 2 <= sizes[label] < sizes[1 - label]
        }
        if synthetic_counts:
            minority_df = rows.filter(f"label = {label}").select(
                "row_id", "trains", *features
            )
            synthetic_df = _interpolate(
                minority_df, features, synthetic_counts, k, seed
            )
            synthetic_dfs.append(synthetic_df.withColumn("label", F.lit(label)))
    return reduce(DataFrame.unionByName, synthetic_dfs)


def _interpolate(
    minority_df: DataFrame,
    features: Sequence[str],
    synthetic_counts: Mapping[int, int],
    k: int,
    seed: int,
) -> DataFrame:
    """Interpolate towards random neighbours, cycling through each set's rows in shuffled order.

    Neighbours are referenced by a surrogate key, and features are joined only for the sampled one.
    row_id cannot serve as that key, since a row may have different features in each training set.
    """
    spark = minority_df.sparkSession
    minority_df = checkpoint(
        minority_df.withColumn("_point", F.monotonically_increasing_id())
    )
    memberships_df = (
        minority_df.withColumn("_bit", F.explode(F.lit(list(synthetic_counts))))
        .filter("trains & _bit != 0")
        .select("row_id", F.col("_bit").alias("trains"), *features)
        .withColumn("_draw", seeded_hash("smote base", seed, "row_id"))
    )
    shuffled_df, sizes = add_row_numbers(
        memberships_df, ["_draw", "row_id"], within="trains"
    )
    base_df = shuffled_df.filter(
        F.col("position") < recode("trains", synthetic_counts)
    ).drop("_draw")
    id_columns = ["row_id", "_point"]
    knn_df = nearest_neighbors(
        base_df, minority_df, features, k + 1, id_columns, mask="trains"
    )
    knn_lookup = Lookup.of(
        knn_df.withColumn("neighbors", exclude_self_match("row_id", k)["_point"])
    )
    neighbors_df = minority_df.select(
        "_point", F.struct("row_id", *features).alias("neighbor")
    )

    synthetic_ids_df = reduce(
        DataFrame.unionByName,
        [
            spark.range(0, n, 1, task_count(spark, n, ROWS_PER_TASK)).selectExpr(
                f"{bit} AS trains",
                "id + 1 AS synthetic_no",
                f"id % {sizes[bit]} AS position",
            )
            for bit, n in synthetic_counts.items()
        ],
    )
    neighbor_idx = F.pmod(
        seeded_hash("smote neighbor", seed, "synthetic_no"), F.size("neighbors")
    )
    sampled_df = knn_lookup.attach(
        synthetic_ids_df, ["trains", "position"], "synthetic_no", "inner"
    ).withColumns(
        {
            "_point": F.get("neighbors", neighbor_idx.cast("int")),
            "gap": seeded_uniform("smote gap", seed, "synthetic_no"),
        }
    )
    pairs_df = Lookup.of_stored(neighbors_df).attach(
        sampled_df, ["_point"], "synthetic_no"
    )
    return pairs_df.selectExpr(
        "trains",
        "synthetic_no",
        "row_id AS base_id",
        "neighbor.row_id AS neighbor_id",
        "gap",
        *[
            f"{name} + gap * (neighbor.{name} - {name}) AS {name}"
            for name in map(quoted, features)
        ],
    )
