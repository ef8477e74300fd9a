"""Command-line interface with one subcommand per job, each taking an input and an output path."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from holdshort.features.engineered import FeatureGroups
from holdshort.features.selected import FULL_DEPTH_FOREST, N_SELECTED, RANKING_FOREST
from holdshort.functions.clock import CLOCK_ENCODINGS
from holdshort.jobs import classification, presets, scoring, selectors
from holdshort.jobs.components import decompose_flights, run_table_pca
from holdshort.jobs.load import (
    HeaderMappedSource,
    load_any_csv,
    load_deliveries,
    read_any_table,
)
from holdshort.jobs.lookup import look_up_flights, store_flights
from holdshort.jobs.model_selection import select_model
from holdshort.jobs.profile import profile_deliveries
from holdshort.jobs.refitted_search import (
    FEATURE_COUNTS,
    SMOOTHING_BASES,
    search_refitted,
)
from holdshort.jobs.rules import (
    CONFIDENCE_THRESHOLDS,
    SUPPORT_THRESHOLDS,
    compare_thresholds,
    mine_deliveries,
)
from holdshort.jobs.similar_rows import find_similar_rows
from holdshort.jobs.tuning import search_trees_at_random
from holdshort.jobs.upkeep import TargetEncodingStore
from holdshort.jobs.wide_rules import RuleThresholds, mine_baskets, mine_labelled_table
from holdshort.models.network import NetworkSetting
from holdshort.models.tree_bins import DEFAULT_BINS
from holdshort.models.tree_nodes import ForestSetting
from holdshort.operators.hashed_neighbors import HashedNeighbors
from holdshort.operators.itemsets import MINERS
from holdshort.operators.rules import MIN_CONFIDENCE, MIN_SUPPORT
from holdshort.session import build_session
from holdshort.sources.flight_store import FlightStore
from holdshort.sources.hashed_table import HashedTable
from holdshort.sources.tables import SCHEMAS
from holdshort.sources.versions import Version, VersionedFolder
from holdshort.streaming.csv_ingest import CsvIngest
from holdshort.streaming.delay_scoring import DelayScoring
from holdshort.streaming.hourly_rates import HourlyDelayRates
from holdshort.streaming.model_monitor import ModelMonitor
from holdshort.streaming.route_profile import LiveRouteProfile
from holdshort.streaming.running import TriggerConfig

Options = argparse.Namespace

_ANY_TABLE_HELP = "any Parquet table, or CSV files with headers"
_BY_HEADER_HELP = "find the columns of CSV deliveries by name, not by position"
_CSV_FOLDER_HELP = "folder of CSV deliveries"
_EXACT_HELP = (
    "let trees try every threshold, as single ones of unlimited depth do by default"
)
_FLIGHTS_HELP = "the flights, as a Parquet table or a CSV file or folder"


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _make_job_command(job: Callable[..., Version], *option_names: str) -> Callable:
    names = "input", "output", *option_names
    return lambda spark, options: job(
        spark, *(getattr(options, name) for name in names)
    )


def _contenders(options: Options, model_names: Sequence[str]) -> presets.Contenders:
    preset = presets.FULL if options.full else presets.QUICK
    return {
        name: preset[name].with_thresholds(options.exact, options.max_bins)
        for name in model_names
    }


def _classify(spark: SparkSession, options: Options) -> Version:
    return classification.classify(
        spark,
        options.input,
        options.output,
        _contenders(options, options.models),
        n_features=options.features or None,
        groups=FeatureGroups(
            options.routes,
            options.clock,
            options.interactions,
            options.times_as,
            options.smoothing,
        ),
        balance=options.balance,
        ranking_forest=_get_ranking_forest(options),
        refit_per_fold=options.refit_per_fold,
    )


def _get_ranking_forest(options: Options) -> ForestSetting:
    return FULL_DEPTH_FOREST if options.full or options.deep_ranking else RANKING_FOREST


def _classify_by_wide_importance(spark: SparkSession, options: Options) -> Version:
    forest = selectors.FULL_FOREST if options.full else selectors.QUICK_FOREST
    return classification.classify_by_wide_importance(
        spark,
        options.input,
        options.output,
        _contenders(options, presets.ON_WIDE_RANKING),
        replace(FULL_DEPTH_FOREST, n_trees=forest.n_trees),
    )


def _select_model(spark: SparkSession, options: Options) -> Version:
    settings = dict(presets.FINALISTS)
    for name, overrides in options.settings.items():
        settings[name] = replace(settings[name], **overrides)
    reports = _table(spark, options.reports, "flight_reports")
    schedule = (
        _table(spark, options.schedule, "scheduled_flights")
        if options.schedule
        else None
    )
    return select_model(
        spark, options.input, reports, options.output, schedule, settings
    )


def _classify_by_one_hot_tree(spark: SparkSession, options: Options) -> Version:
    (candidate,) = _contenders(options, ["one_hot_tree"]).values()
    return classification.classify_by_one_hot_tree(
        spark, options.input, options.output, candidate
    )


def _compare_selectors(spark: SparkSession, options: Options) -> Version:
    forest = selectors.FULL_FOREST if options.full else selectors.QUICK_FOREST
    return selectors.compare_selectors(
        spark,
        options.input,
        options.output,
        forest,
        ranking_forest=_get_ranking_forest(options),
    )


def _search_trees(spark: SparkSession, options: Options) -> Version:
    split_args = options.exact, options.max_bins
    search_trees_at_random(
        spark, options.input, options.output, options.trials, *split_args
    )
    return VersionedFolder(spark, options.output).latest()


def _train(spark: SparkSession, options: Options) -> Version:
    return scoring.train_model(spark, options.input, options.output, options.model)


def _train_network(spark: SparkSession, options: Options) -> Version:
    hyperparams = tuple(options.hidden), options.activation, options.penalty
    config = NetworkSetting(*hyperparams, max_passes=options.passes)
    return scoring.train_network(spark, options.input, options.output, config)


def _read_input_table(spark: SparkSession, options: Options) -> DataFrame:
    return read_any_table(spark, options.input, f"{options.output}/loaded")


def _get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _mine_basket_rules(spark: SparkSession, options: Options) -> Version:
    thresholds = RuleThresholds(options.support, options.confidence, options.length)
    df = spark.read.parquet(options.input)
    mining_args = (options.consequents, options.miner)
    return mine_baskets(df, options.output, options.items, thresholds, *mining_args)


def _mine_wide_rules(spark: SparkSession, options: Options) -> Version:
    df = _read_input_table(spark, options).drop(*options.ignore)
    numeric = _get_numeric_columns(df.drop(options.label, *options.categorical))
    categorical = df.drop(options.label, *numeric).columns
    thresholds = RuleThresholds(options.support, options.confidence, options.length)
    return mine_labelled_table(
        df, options.output, options.label, numeric, categorical, thresholds
    )


def _run_pca(spark: SparkSession, options: Options) -> Version:
    df = _read_input_table(spark, options)
    return run_table_pca(
        df, options.output, _get_numeric_columns(df.drop(*options.ignore))
    )


def _find_similar_rows(spark: SparkSession, options: Options) -> Version:
    queries, candidates = map(
        spark.read.parquet, (options.input, options.among or options.input)
    )
    search = HashedNeighbors(
        options.k,
        options.dimensions,
        options.recall,
        options.bucket_size,
        options.max_tables,
    )
    column_names = options.id, options.vector
    return find_similar_rows(queries, candidates, options.output, search, *column_names)


def _look_up_flights(spark: SparkSession, options: Options) -> Version:
    return look_up_flights(
        _read_input_table(spark, options), options.store, options.output
    )


def _create_monitor(spark: SparkSession, options: Options) -> ModelMonitor:
    if options.store:
        return ModelMonitor(HashedTable.open(spark, options.store), options.output)
    return ModelMonitor(_table(spark, options.flights, "flights"), options.output)


def _score(spark: SparkSession, options: Options) -> Version:
    schedule = _table(spark, options.input, "scheduled_flights")
    return scoring.score_schedule(
        schedule, options.model_folder, options.output, options.model
    )


def _merge_flight_reports(spark: SparkSession, options: Options) -> None:
    store = FlightStore(spark, f"{options.output}/flights")
    store.start(
        _table(spark, options.start_from, "flights") if options.start_from else None
    )
    TargetEncodingStore(spark, f"{options.output}/encodings", store).apply(
        _table(spark, options.input, "flight_reports")
    )


def _make_stream_command(job_factory: Callable) -> Callable:
    def run(spark: SparkSession, options: Options) -> None:
        trigger = TriggerConfig(options.every, options.max_files)
        job_factory(spark, options).start(options.input, trigger).awaitTermination()

    return run


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler taking (spark, options)."""
    parser = argparse.ArgumentParser(
        prog="holdshort", description="Flight-delay jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, description: str, input_help: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="output folder")
        subparser.set_defaults(run=handler, read_as=str)
        if input_help in (_CSV_FOLDER_HELP, _FLIGHTS_HELP):
            by_header = {
                "dest": "read_as",
                "action": "store_const",
                "const": HeaderMappedSource,
            }
            subparser.add_argument(
                "--by-header", help=_BY_HEADER_HELP, default=str, **by_header
            )
        return subparser

    def add_search_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, description, _FLIGHTS_HELP, handler)
        subparser.add_argument(
            "--full", action="store_true", help="use the full preset, not the quick"
        )
        return subparser

    def add_stream_command(
        name: str, description: str, job_factory: Callable
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name,
            description,
            "folder into which files land",
            _make_stream_command(job_factory),
        )
        subparser.add_argument(
            "--every", help="keep running at this interval, like '1 minute'"
        )
        subparser.add_argument(
            "--max-files", type=int, default=TriggerConfig().max_files_per_batch
        )
        return subparser

    add_command(
        "load",
        "Load deliveries into a typed table.",
        _CSV_FOLDER_HELP,
        _make_job_command(load_deliveries),
    )
    add_command(
        "load-any",
        "Load CSV without a schema.",
        "folder",
        _make_job_command(load_any_csv, "multiline"),
    ).add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    add_command(
        "profile",
        "Profile deliveries.",
        _CSV_FOLDER_HELP,
        _make_job_command(profile_deliveries),
    )
    rules_handler = _make_job_command(mine_deliveries, "support", "confidence")
    rules_cmd = add_command(
        "rules", "Mine delay rules from deliveries.", _CSV_FOLDER_HELP, rules_handler
    )
    rules_cmd.add_argument("--support", type=Fraction, default=MIN_SUPPORT)
    rules_cmd.add_argument("--confidence", type=Fraction, default=MIN_CONFIDENCE)
    coverage_handler = _make_job_command(compare_thresholds, "supports", "confidences")
    coverage_cmd = add_command(
        "rule-coverage",
        "Compare thresholds for rules.",
        _FLIGHTS_HELP,
        coverage_handler,
    )
    coverage_cmd.add_argument(
        "--supports", type=Fraction, nargs="+", default=SUPPORT_THRESHOLDS
    )
    coverage_cmd.add_argument(
        "--confidences", type=Fraction, nargs="+", default=CONFIDENCE_THRESHOLDS
    )
    baskets_cmd = add_command(
        "basket-rules", "Mine lists of items.", "Parquet table", _mine_basket_rules
    )
    baskets_cmd.add_argument(
        "--items", default="items", help="the column with the lists"
    )
    baskets_cmd.add_argument(
        "--consequents", nargs="+", help="the items allowed on the right side"
    )
    baskets_cmd.add_argument(
        "--miner", choices=MINERS, help="by default, chosen to suit the baskets"
    )
    wide_rules_cmd = add_command(
        "wide-rules",
        "Mine rules that predict a label.",
        _ANY_TABLE_HELP,
        _mine_wide_rules,
    )
    wide_rules_cmd.add_argument("--label", required=True)
    wide_rules_cmd.add_argument(
        "--categorical", nargs="+", default=[], help="numbers not to be binned"
    )
    for mining_cmd in (baskets_cmd, wide_rules_cmd):
        mining_cmd.add_argument(
            "--support", type=Fraction, default=RuleThresholds.support
        )
        mining_cmd.add_argument(
            "--confidence", type=Fraction, default=RuleThresholds.confidence
        )
        mining_cmd.add_argument(
            "--length", type=int, default=RuleThresholds.length, help="most items"
        )
    pca_cmd = add_command(
        "components", "Correlate and decompose numbers.", _ANY_TABLE_HELP, _run_pca
    )
    for table_cmd in (wide_rules_cmd, pca_cmd):
        table_cmd.add_argument("--ignore", nargs="+", default=[], help="such as ids")
    pca_handler = _make_job_command(decompose_flights)
    add_command(
        "one-hot-components",
        "Correlate and decompose one-hot features.",
        _FLIGHTS_HELP,
        pca_handler,
    )
    similar_cmd = add_command(
        "similar",
        "Find the nearest of wide vectors.",
        "Parquet queries",
        _find_similar_rows,
    )
    similar_cmd.add_argument(
        "--among", help="Parquet candidates; by default the queries themselves"
    )
    similar_cmd.add_argument("--id", default="id", help="the column with unique ids")
    similar_cmd.add_argument(
        "--vector", default="vector", help="the column with arrays or ML vectors"
    )
    similar_cmd.add_argument("--dimensions", type=int, required=True)
    similar_cmd.add_argument("--k", type=int, default=15, help="neighbours per query")
    similar_cmd.add_argument(
        "--recall", type=float, default=HashedNeighbors.recall, help="at least"
    )
    similar_cmd.add_argument(
        "--bucket-size", type=int, default=HashedNeighbors.bucket_size
    )
    similar_cmd.add_argument(
        "--max-tables", type=int, default=HashedNeighbors.max_tables
    )

    classify_cmd = add_search_command(
        "classify", "Tune and evaluate models on engineered features.", _classify
    )
    model_names = [name for name in presets.FULL if name != "one_hot_tree"]
    classify_cmd.add_argument("--models", nargs="+", choices=model_names, required=True)
    classify_cmd.add_argument(
        "--features", type=int, default=N_SELECTED, help="0: the better half"
    )
    classify_cmd.add_argument(
        "--balance", action="store_true", help="oversample the minority class"
    )
    classify_cmd.add_argument(
        "--times-as", choices=CLOCK_ENCODINGS, default=CLOCK_ENCODINGS[0]
    )
    classify_cmd.add_argument(
        "--smoothing", type=Fraction, default=FeatureGroups().smoothing_base
    )
    classify_cmd.add_argument(
        "--refit-per-fold", action="store_true", help="prepare inside each fold"
    )
    for group in ("routes", "clock", "interactions"):
        classify_cmd.add_argument(
            f"--{group}", action=argparse.BooleanOptionalAction, default=True
        )
    one_hot_cmd = add_search_command(
        "one-hot-tree",
        "Tune and evaluate a tree on one-hot features.",
        _classify_by_one_hot_tree,
    )
    selectors_cmd = add_search_command(
        "compare-selectors", "Compare four feature selectors.", _compare_selectors
    )
    for ranking_cmd in (classify_cmd, selectors_cmd):
        ranking_cmd.add_argument(
            "--deep-ranking", action="store_true", help="rank by full-depth trees"
        )
    importance_cmd = add_search_command(
        "wide-importance",
        "Tune models on ranked one-hot features.",
        _classify_by_wide_importance,
    )
    refit_handler = _make_job_command(search_refitted, "smoothings", "features")
    refit_cmd = add_command(
        "refitted-search",
        "Tune the preparation per fold.",
        _FLIGHTS_HELP,
        refit_handler,
    )
    refit_cmd.add_argument(
        "--smoothings", type=Fraction, nargs="+", default=SMOOTHING_BASES
    )
    refit_cmd.add_argument("--features", type=int, nargs="+", default=FEATURE_COUNTS)
    select_cmd = add_command(
        "select-model", "Keep the best of eight models.", _FLIGHTS_HELP, _select_model
    )
    select_cmd.add_argument(
        "--reports", required=True, help="Parquet reports to judge the models on"
    )
    select_cmd.add_argument(
        "--schedule", help="Parquet table of flights for the winner to score"
    )
    select_cmd.add_argument(
        "--settings", type=json.loads, default={}, help='like {"knn": {"k": 9}}'
    )
    bayes_handler = _make_job_command(classification.classify_by_f_test_naive_bayes)
    add_command(
        "f-test-bayes",
        "Tune and evaluate naive Bayes on one-hot features.",
        _FLIGHTS_HELP,
        bayes_handler,
    )
    search_trees_cmd = add_command(
        "search-trees", "Search tree settings at random.", _FLIGHTS_HELP, _search_trees
    )
    search_trees_cmd.add_argument("--trials", type=int, default=presets.N_RANDOM_TREES)
    for tree_cmd in (classify_cmd, one_hot_cmd, importance_cmd, search_trees_cmd):
        tree_cmd.add_argument(
            "--exact", action=argparse.BooleanOptionalAction, help=_EXACT_HELP
        )
        tree_cmd.add_argument(
            "--max-bins", type=int, default=DEFAULT_BINS, help="per feature"
        )
    exact_tree_handler = _make_job_command(
        classification.classify_by_exact_tree, "features"
    )
    exact_tree_cmd = add_command(
        "exact-tree",
        "Grow, list and evaluate an unpruned tree.",
        _FLIGHTS_HELP,
        exact_tree_handler,
    )
    exact_tree_cmd.add_argument(
        "--features", type=int, default=20, help="how many one-hot features"
    )

    train_cmd = add_command(
        "train", "Train and save a model without a search.", _FLIGHTS_HELP, _train
    )
    train_cmd.add_argument(
        "--model", choices=scoring.MODEL_PRESETS, default="random_forest"
    )
    svm_handler = _make_job_command(scoring.train_calibrated_svm)
    add_command(
        "train-svm",
        "Train a calibrated support vector classifier.",
        _FLIGHTS_HELP,
        svm_handler,
    )
    network_cmd = add_command(
        "train-network", "Train and save one network.", _FLIGHTS_HELP, _train_network
    )
    network_cmd.add_argument(
        "--hidden", type=int, nargs="+", default=[50], help="units per layer"
    )
    network_cmd.add_argument("--activation", choices=("tanh", "relu"), default="tanh")
    network_cmd.add_argument("--penalty", type=float, default=NetworkSetting.penalty)
    network_cmd.add_argument(
        "--passes", type=int, default=NetworkSetting.max_passes, help="at most"
    )
    score_cmd = add_command(
        "score", "Score scheduled flights.", "Parquet table of the schedule", _score
    )
    score_cmd.add_argument(
        "--model-folder", required=True, help="output folder of a training job"
    )
    score_cmd.add_argument("--model", help="which model, if that job trained several")
    merge_cmd = add_command(
        "merge",
        "Merge reports and update encodings.",
        "Parquet reports",
        _merge_flight_reports,
    )
    merge_cmd.add_argument(
        "--start-from", help="Parquet table of flights for a new store"
    )
    add_command(
        "store",
        "Store flights for lookups by id.",
        _FLIGHTS_HELP,
        _make_job_command(store_flights),
    )
    lookup_cmd = add_command(
        "look-up", "Fetch the flight of each row_id.", _ANY_TABLE_HELP, _look_up_flights
    )
    lookup_cmd.add_argument(
        "--store", required=True, help="output folder of the command store"
    )

    add_stream_command(
        "stream-csv",
        "Take in CSV deliveries as they land.",
        lambda spark, options: CsvIngest(spark, options.output, options.by_header),
    ).add_argument("--by-header", action="store_true", help=_BY_HEADER_HELP)
    for name, description, job in [
        ("stream-hourly", "Keep hourly delay rates current.", HourlyDelayRates),
        ("stream-routes", "Keep route statistics current.", LiveRouteProfile),
    ]:
        add_stream_command(
            name,
            description,
            lambda spark, options, job=job: job(spark, options.output),
        )
    add_stream_command(
        "stream-scoring",
        "Score scheduled flights as they arrive.",
        lambda spark, options: DelayScoring(
            spark, options.model_folder, options.output
        ),
    ).add_argument(
        "--model-folder", required=True, help="output folder of a training job"
    )
    monitor_cmd = add_stream_command(
        "stream-monitor",
        "Track the daily quality of forecasting models.",
        _create_monitor,
    )
    outcomes_group = monitor_cmd.add_mutually_exclusive_group(required=True)
    outcomes_group.add_argument(
        "--flights", help="Parquet table of flights with outcomes"
    )
    outcomes_group.add_argument("--store", help="output folder of the command store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the paths of the tables it published."""
    options = build_parser().parse_args(argv)
    options.input = options.read_as(options.input)
    version = options.run(build_session(), options)
    if version is not None:
        print(*(f"{version.path}/{name}" for name in sorted(version.tables)), sep="\n")
