"""Queries for binning flights and for mining and applying association rules."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, make_scratch_path, spread
from holdshort.features import baskets
from holdshort.features.baskets import (
    FIXED_BINNING_SCHEME,
    FLIGHT_BASKET_SCHEMA,
    build_flight_baskets,
)
from holdshort.features.engineered import FeatureGroups, Preparation
from holdshort.features.purchases import build_customer_baskets
from holdshort.functions.scalars import recode
from holdshort.jobs.rules import (
    TOP_N_BY_LIFT,
    compare_binning_schemes,
    compare_thresholds,
    export_top_rules,
)
from holdshort.jobs.wide_rules import RuleThresholds, mine_baskets, mine_labelled_table
from holdshort.operators import rules
from holdshort.operators.binning import BinLearner, Binning
from holdshort.sources.tables import FLIGHT_FIELDS, LABEL, ROW_ID, read_table
from holdshort.sources.versions import VersionedFolder

_RULE_COLUMNS = ("rule", "consequent", "n_items", *rules.RULE_MEASURES)


def _apply_binnings(
    flights: DataFrame, name_column: str, binnings: Mapping[str, Binning]
) -> DataFrame:
    """Return bin assignments in long format, with one row per flight and named binning."""
    stack_args = [
        arg
        for name, bins in binnings.items()
        for arg in (F.lit(name), bins.described())
    ]
    stacked = flights.select(
        ROW_ID, F.stack(F.lit(len(binnings)), *stack_args).alias(name_column, "b")
    )
    return stacked.select(ROW_ID, name_column, "b.*")


def _mine_flight_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.mine_class_rules(
        build_flight_baskets(read_table(spark, data_dir, "flights")),
        FLIGHT_BASKET_SCHEMA,
    )


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight's departure time to one of four equal-width bins."""
    flights = read_table(spark, data_dir, "flights")
    bins = BinLearner(flights, ["dep_time"]).equal_width("dep_time", baskets.TIME_SPANS)
    return _apply_binnings(flights, "column_name", {"dep_time": bins}).drop(
        "column_name", "centre"
    )


def bin_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to a departure time quartile and a duration tertile."""
    flights = read_table(spark, data_dir, "flights")
    labels = {"dep_time": baskets.TIME_QUARTILES, "duration": baskets.LENGTH_TERTILES}
    learner = BinLearner(flights, list(labels))
    binnings = {
        column: learner.equal_frequency(column, labels[column]) for column in labels
    }
    return _apply_binnings(flights, "column_name", binnings).drop("centre")


def bin_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each flight's departure time and duration using one-dimensional k-means."""
    flights = read_table(spark, data_dir, "flights")
    fitted_binnings = BinLearner(flights, ["dep_time", "duration"]).kmeans(
        baskets.CLUSTERINGS
    )
    binnings = {f"{bins.column}_{len(bins.labels)}": bins for bins in fitted_binnings}
    return _apply_binnings(flights, "binning", binnings).drop(
        "lower_edge", "upper_edge"
    )


def bin_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to a six-hour departure bin and a duration bin using fixed edges."""
    binnings = {bins.column: bins for bins in FIXED_BINNING_SCHEME}
    binned = _apply_binnings(
        read_table(spark, data_dir, "flights"), "column_name", binnings
    )
    return binned.select(ROW_ID, "column_name", "bin", "bin_label")


def flight_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight as a transaction of named items."""
    flight_baskets = build_flight_baskets(
        read_table(spark, data_dir, "flights"), keep=[ROW_ID]
    )
    return FLIGHT_BASKET_SCHEMA.with_items(flight_baskets).select(
        ROW_ID, "item_list", "n_items"
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all flight itemsets with at least 0.01% support."""
    flights = read_table(spark, data_dir, "flights")
    return rules.mine_frequent_itemsets(
        build_flight_baskets(flights), FLIGHT_BASKET_SCHEMA
    )


def class_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that predict the delayed or on-time class with at least 85% confidence."""
    mined_rules = _mine_flight_rules(spark, data_dir)
    return mined_rules.select("rule", "consequent", "n_items", *rules.RULE_MEASURES)


def binning_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rules mined under four binning schemes and flag the best scheme."""
    with VersionedFolder(
        spark, make_scratch_path(spark, "scheme-comparison")
    ).publish() as version:
        compare_binning_schemes(version, read_table(spark, data_dir, "flights"))
    return version.read("scheme_comparison")


def top_rules_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six rules per class by confidence, overall and among the top-lift rules."""
    mined_rules = checkpoint(_mine_flight_rules(spark, data_dir))
    pools = {
        "all": mined_rules,
        "top_lift": rules.get_top_rules_by_lift(mined_rules, TOP_N_BY_LIFT),
    }
    with VersionedFolder(
        spark, make_scratch_path(spark, "top-rules")
    ).publish() as version:
        return export_top_rules(version, pools)


def rule_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled flight's highest-confidence matching rule and its prediction."""
    scheduled_baskets = build_flight_baskets(
        read_table(spark, data_dir, "scheduled_flights"), ["schedule_id"]
    )
    mined_rules = _mine_flight_rules(spark, data_dir)
    return rules.find_best_matching_rules(
        scheduled_baskets, FLIGHT_BASKET_SCHEMA, mined_rules, "schedule_id"
    ).selectExpr(
        "schedule_id",
        "int(n_rules[1]) AS n_delayed_rules",
        "int(n_rules[0]) AS n_on_time_rules",
        "rule",
        "confidence",
        f"int(consequent = '{baskets.DELAYED_CONSEQUENT}') AS prediction",
    )


def rule_threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that the rules cover and classify correctly at nine threshold pairs."""
    flights = read_table(spark, data_dir, "flights")
    output_dir = make_scratch_path(spark, "thresholds")
    return compare_thresholds(spark, flights, output_dir).read("coverage")


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rule's confidence on a holdout set of newly reported flights."""
    reports = read_table(spark, data_dir, "flight_reports")
    original_reports = reports.filter(f"NOT is_correction AND {LABEL} IN (0, 1)")
    holdout_baskets = build_flight_baskets(
        original_reports.select("report_id", *FLIGHT_FIELDS).distinct()
    )
    return rules.validate_rules(
        holdout_baskets, FLIGHT_BASKET_SCHEMA, _mine_flight_rules(spark, data_dir)
    )


def wide_class_rules_job(
    spark: SparkSession, data_dir: str, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine delay rules of up to ten items over all engineered features, airline and airports."""
    flights = read_table(spark, data_dir, "flights")
    groups = FeatureGroups()
    categorical_columns = [*groups.categorical, "airline", "airport_from", "airport_to"]
    preparation = Preparation.fit(flights, [*groups.numeric, *categorical_columns])
    features_df = preparation.engineer_history(spread(flights))
    labelled_df = checkpoint(
        features_df.withColumn("Class", recode(LABEL, baskets.CLASS_NAMES))
    )
    output_dir = make_scratch_path(spark, "wide-rules")
    classes = FLIGHT_BASKET_SCHEMA.classes
    run = mine_labelled_table(
        labelled_df,
        output_dir,
        "Class",
        groups.numeric,
        categorical_columns,
        thresholds,
        classes,
    )
    return run.read("rules").select(*_RULE_COLUMNS)


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand, type and size association rules from customer baskets at 50% minimum support."""
    tables = (
        spark.read.parquet(f"{data_dir}/{n}.parquet")
        for n in ("orders", "lineitem", "part")
    )
    output_dir = make_scratch_path(spark, "basket-rules")
    thresholds = RuleThresholds(support=Fraction(1, 2))
    run = mine_baskets(build_customer_baskets(*tables), output_dir, "items", thresholds)
    return run.read("rules").select(*_RULE_COLUMNS)
