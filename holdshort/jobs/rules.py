"""Mine delay association rules for four binning schemes and export the best scheme's rules."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, run_concurrently, create_local_df, spread
from holdshort.features.baskets import (
    DELAYED_CONSEQUENT,
    FLIGHT_BASKET_SCHEMA,
    build_flight_baskets,
    fit_binning_schemes,
)
from holdshort.jobs.load import CsvSource, FlightSource, read_flights, ingest_csv_folder
from holdshort.operators.rules import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    RULE_MEASURES,
    mine_class_rules,
    get_top_rules_by_lift,
    most_confident,
    filter_rules_by_consequent,
    threshold_coverage,
)
from holdshort.sources.versions import Version, VersionedFolder

TOP_N_PER_SCHEME = 5
TOP_N_BY_LIFT = 150
TOP_N_PER_CLASS = 6
SUPPORT_THRESHOLDS = tuple(map(Fraction, ("0.0001", "0.001", "0.01")))
CONFIDENCE_THRESHOLDS = tuple(map(Fraction, ("0.75", "0.85", "0.95")))


def compare_binning_schemes(
    version: Version,
    flights: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules for all binning schemes together and return them, tagged by `scheme`.

    Writes `scheme_top_rules` and `scheme_comparison`, which flags the scheme with the
    highest-confidence rule as best.
    """
    schemes = fit_binning_schemes(flights)
    baskets = build_flight_baskets(spread(flights), schemes=schemes)
    rules = checkpoint(
        mine_class_rules(
            baskets, FLIGHT_BASKET_SCHEMA, min_support, min_confidence, ["scheme"]
        )
    )
    top_rules = version.write(
        "scheme_top_rules",
        most_confident(rules, ["scheme"], TOP_N_PER_SCHEME).select(
            "scheme", "rank", "rule", *RULE_MEASURES
        ),
    )
    rule_counts = rules.groupBy("scheme").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("consequent") == DELAYED_CONSEQUENT).alias("n_delayed"),
    )
    comparison = (
        create_local_df(
            version.spark, enumerate(schemes), "precedence int, scheme string"
        )
        .join(rule_counts, "scheme", "left")
        .join(top_rules.filter("rank = 1"), "scheme", "left")
        .selectExpr(
            "scheme",
            "nvl(n, 0) AS n_rules",
            "nvl(n_delayed, 0) AS n_delayed_rules",
            "nvl(confidence, 0) AS max_confidence",
            "rule AS top_rule",
            "row_number() OVER (ORDER BY confidence DESC NULLS LAST, precedence) = 1 AS is_best",
        )
    )
    version.write("scheme_comparison", comparison)
    return rules


def export_top_rules(version: Version, pools: Mapping[str, DataFrame]) -> DataFrame:
    """Export each pool's top rules per class, by confidence, as `<pool>_<class>` CSV files."""
    tagged_dfs = [
        rules.drop("rank").withColumn("pool", F.lit(name))
        for name, rules in pools.items()
    ]
    all_rules = reduce(DataFrame.unionByName, tagged_dfs)
    top_rules = checkpoint(
        most_confident(all_rules, ["pool", "consequent"], TOP_N_PER_CLASS)
    )

    def export_class_rules(pool: str, class_name: str) -> None:
        class_rules = filter_rules_by_consequent(
            top_rules, FLIGHT_BASKET_SCHEMA.consequent(class_name)
        )
        report = class_rules.filter(F.col("pool") == pool).select(
            "rank", "rule", *RULE_MEASURES
        )
        version.export_csv(f"{pool}_{class_name}", report, "rank")

    pool_class_pairs = product(pools, FLIGHT_BASKET_SCHEMA.classes)
    run_concurrently(
        version.spark, [partial(export_class_rules, *pair) for pair in pool_class_pairs]
    )
    return top_rules.select("pool", "consequent", "rank", "rule", *RULE_MEASURES)


def compare_thresholds(
    spark: SparkSession,
    source: FlightSource,
    output_folder: str,
    supports: Sequence[Fraction] = SUPPORT_THRESHOLDS,
    confidences: Sequence[Fraction] = CONFIDENCE_THRESHOLDS,
) -> Version:
    """Write `coverage`: the number of flights covered per support and confidence threshold pair."""
    with VersionedFolder(spark, output_folder).publish() as version:
        baskets = build_flight_baskets(read_flights(version, source))
        version.write(
            "coverage",
            threshold_coverage(baskets, FLIGHT_BASKET_SCHEMA, supports, confidences),
        )
    return version


def mine_deliveries(
    spark: SparkSession,
    source: CsvSource,
    output_folder: str,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> Version:
    """Ingest the CSV files, compare binning schemes and export the best scheme's top rules.

    `top_lift` contains the highest-lift rules; `top_lift_Delayed` and `top_lift_NotDelayed` contain
    the highest-confidence rules among those. A class with no rules produces a header-only file.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        flights = ingest_csv_folder(version, source)
        rules = compare_binning_schemes(version, flights, min_support, min_confidence)
        best_scheme = version.read("scheme_comparison").filter("is_best")
        top_lift_rules = checkpoint(
            get_top_rules_by_lift(
                rules.join(best_scheme, "scheme", "semi"), TOP_N_BY_LIFT
            )
        )
        columns = [
            "rank",
            "scheme",
            "rule",
            "support",
            "confidence",
            "coverage",
            "lift",
        ]
        version.export_csv(
            "top_lift", top_lift_rules.select(*columns, "rule_count"), "rank"
        )
        export_top_rules(version, {"top_lift": top_lift_rules})
    return version
