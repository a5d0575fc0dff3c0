"""CLI commands. Each is a thin wrapper around the library that takes paths as strings.

Positional parameters become positional CLI arguments, and keyword-only parameters become options.
"""

from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from gablemark.evaluation.error_report import read_error_report, write_error_report
from gablemark.experiments.readout import build_experiment_readout
from gablemark.functions.statistics import SIGNIFICANCE
from gablemark.ingest import manifest
from gablemark.ingest.snapshots import SnapshotFiles, write_raw_layer
from gablemark.market import catalog, dashboard
from gablemark.market.catalog import Analyses
from gablemark.market.turnover import compute_listing_turnover
from gablemark.monitoring.drift import get_summary_with_districts, write_drift_report
from gablemark.monitoring.gate import (
    TOLERANCE,
    ReleaseBlocked,
    judge_candidate,
    require_pass,
)
from gablemark.monitoring.latency import latency_summary
from gablemark.monitoring.ledger import Ledger
from gablemark.monitoring.prediction_log import PredictionLog
from gablemark.monitoring.usage import get_latest_entries, compute_log_stats
from gablemark.operators.lineage import scratch_scope
from gablemark.plans.refresh import Site
from gablemark.serving.comparables import find_similar_listings
from gablemark.serving.estimates import answer_requests
from gablemark.serving.health import check_site_health
from gablemark.serving.market import get_example_listings
from gablemark.sources import schemas
from gablemark.sources.lines import read_csv_records
from gablemark.sources.store import Store
from gablemark.sources.tables import read_rows, create_literal_df
from gablemark.streaming.experiments import Conversions
from gablemark.streaming.listings import (
    CrawlIngest,
    CurrentListings,
    PriceChanges,
    SnapshotIngest,
)
from gablemark.streaming.service import (
    DistrictDrift,
    EstimateRequests,
    PredictionsByDay,
)
from gablemark.valuation import studies
from gablemark.valuation.model import BoostedModel, read_metadata
from gablemark.valuation.training import Recipe, train_model
from gablemark.warehouse import loading
from gablemark.warehouse.listings import summarize_freshness
from gablemark.warehouse.state import Warehouse

_PANELS = {
    "overview": dashboard.overview,
    "insight_cards": dashboard.insight_cards,
    "price_change_report": dashboard.price_change_report,
}
_RECIPES = {**studies.MODEL_SERIES, "linear_full": Recipe("full", trees=None)}
_STREAMS = {
    "crawls": CrawlIngest,
    "history": SnapshotIngest,
    "listings": CurrentListings,
    "price-changes": PriceChanges,
    "predictions-by-day": PredictionsByDay,
    "conversions": Conversions,
}
_QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "market",
    "valuation",
    "evaluation",
    "serving",
    "monitoring",
    "experiments",
    "streaming",
    "plans",
)


def plan_fetch(
    spark: SparkSession, upstream: str, *, warehouse: str | None = None
) -> DataFrame:
    """Select the crawl file to fetch per city and date from per-city upstream subdirectories."""
    if warehouse is None:
        history_df = create_literal_df(spark, [], schemas.HISTORY)
    else:
        history_df = Warehouse.open(spark, warehouse).history
    return manifest.select_files_to_fetch(
        manifest.list_source_files(spark, upstream), history_df
    )


def check_upstream(spark: SparkSession, upstream: str) -> DataFrame:
    """Validate that the upstream directory has a file for every date a quick rebuild requires."""
    required_files_df = manifest.find_required_files(
        manifest.list_source_files(spark, upstream)
    )
    if missing_dates := manifest.get_missing_dates(required_files_df):
        raise FileNotFoundError(
            f"no crawl file for {', '.join(map(str, missing_dates))}"
        )
    return required_files_df


def inspect(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Report the structure and data quality issues of fetched CSV files without ingesting them."""
    return SnapshotFiles(read_csv_records(spark, csv_folder)).inspect()


def build_warehouse(spark: SparkSession, csv_folder: str, warehouse: str) -> DataFrame:
    """Rebuild a warehouse from a directory of crawl files."""
    return summarize_freshness(
        loading.build_warehouse(spark, csv_folder, warehouse).history
    )


def adopt(spark: SparkSession, history: str, warehouse: str) -> DataFrame:
    """Initialize a warehouse from an already cleaned Parquet history table without copying it."""
    return summarize_freshness(loading.adopt_history(spark, history, warehouse).history)


def merge(spark: SparkSession, csv_folder: str, warehouse: str) -> DataFrame:
    """Incrementally load new crawl files into a warehouse."""
    listings_df = loading.merge_files(spark, csv_folder, warehouse)
    return listings_df.groupBy("merge_action").count()


def show(
    spark: SparkSession,
    name: str,
    *,
    warehouse: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Show a market analysis or dashboard panel from the warehouse, falling back to the cache."""
    analysis_catalog = Analyses.open(spark, warehouse, cache)
    return (
        _PANELS[name](analysis_catalog) if name in _PANELS else analysis_catalog[name]
    )


def turnover(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count new, retained, relisted and delisted listings between consecutive crawls."""
    return compute_listing_turnover(Warehouse.open(spark, warehouse).history)


def sql(
    spark: SparkSession, warehouse: str, statement: str, *, bind: tuple[str, ...] = ()
) -> DataFrame:
    """Run Spark SQL on listings_all, listings and price_changes; --bind city=bj sets :city."""
    Warehouse.open(spark, warehouse).create_views()
    return spark.sql(statement, args=dict(binding.split("=", 1) for binding in bind))


def export_cache(spark: SparkSession, warehouse: str, cache: str) -> None:
    """Publish every market analysis as a JSON cache."""
    catalog.export_cache(Warehouse.open(spark, warehouse), cache)


@scratch_scope()
def train(
    spark: SparkSession,
    warehouse: str,
    model: str,
    *,
    exp_id: str,
    ledger: str,
    recipe: str = "boosted_full_te",
    skip_cv: bool = False,
    trial: bool = False,
    publish: bool = False,
) -> None:
    """Train, evaluate and log a model. By default, publish it unless it is a baseline or --trial."""
    model_config = _lookup_choice("recipe", recipe, _RECIPES)
    publish_override = False if trial else publish or None
    warehouse_state = Warehouse.open(spark, warehouse)
    train_model(
        warehouse_state,
        exp_id,
        model,
        Ledger(spark, ledger),
        model_config,
        not skip_cv,
        publish_override,
    )


def tune(
    spark: SparkSession, warehouse: str, model: str, *, exp_id: str, ledger: str
) -> DataFrame:
    """Run a cross-validated grid search over tree hyperparameters and publish the best model."""
    return studies.tune(
        Warehouse.open(spark, warehouse), exp_id, model, Ledger(spark, ledger)
    )


def compare_models(
    spark: SparkSession, warehouse: str, *, exp_id: str, ledger: str
) -> DataFrame:
    """Show the gains over the linear baseline from trees, business circles and target encoding."""
    return studies.compare_series(
        Warehouse.open(spark, warehouse), exp_id, Ledger(spark, ledger)
    )


def time_split(
    spark: SparkSession, warehouse: str, *, exp_id: str, ledger: str
) -> DataFrame:
    """Run out-of-time validation, splitting listings by last-seen date. No model is saved."""
    warehouse_state = Warehouse.open(spark, warehouse)
    return studies.evaluate_over_time(
        warehouse_state, exp_id, Ledger(spark, ledger)
    ).dropna(subset="y_pred")


def importance(spark: SparkSession, model: str) -> DataFrame:
    """Show the feature importances of a saved model."""
    return BoostedModel.load(spark, model).importance()


def error_report(
    spark: SparkSession, predictions: str, warehouse: str, report: str
) -> DataFrame:
    """Publish an error analysis of holdout predictions read from Parquet, CSV or JSON Lines."""
    holdout_df = read_rows(spark, predictions, schemas.HOLDOUT_PREDICTIONS)
    listings_df = Warehouse.open(spark, warehouse).main_city_listings
    write_error_report(holdout_df, listings_df, report)
    return show_errors(spark, report)


def show_errors(spark: SparkSession, report: str) -> DataFrame:
    """Show a published error report: overall metrics and all segments, highest error first."""
    return read_error_report(spark, report).orderBy("dimension", "segment_rank")


def gate(
    spark: SparkSession, published: str, candidate: str, *, tolerance: float = TOLERANCE
) -> None:
    """Fail if a candidate's holdout error exceeds the published model's beyond the tolerance."""
    model_metadata = [
        read_metadata(spark, model_path) for model_path in (published, candidate)
    ]
    require_pass(judge_candidate(spark, *model_metadata, tolerance))


def estimate(
    spark: SparkSession,
    requests: str,
    answers: str,
    *,
    model: str,
    log: str,
    warehouse: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Score requests read from Parquet, CSV or JSON Lines, then publish and log the estimates."""
    requests_df = read_rows(spark, requests, schemas.REQUESTS)
    estimates_df = answer_requests(
        requests_df, Analyses.open(spark, warehouse, cache), model, log, answers
    )
    return estimates_df.select(
        "request_id", "p10", "p50", "p90", "total_p50_wan", "factors"
    )


def similar(
    spark: SparkSession,
    requests: str,
    *,
    warehouse: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Find comparable listings for each request by district and closest floor area."""
    requests_df = read_rows(spark, requests, schemas.REQUESTS)
    return find_similar_listings(
        requests_df, get_example_listings(Analyses.open(spark, warehouse, cache))
    )


def health(
    spark: SparkSession,
    model: str,
    *,
    warehouse: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Report serving readiness, model quality and data freshness."""
    return check_site_health(Analyses.open(spark, warehouse, cache), model)


def usage(spark: SparkSession, log: str) -> DataFrame:
    """Summarize a prediction log: volume, typical estimate and most requested districts."""
    return compute_log_stats(PredictionLog(spark, log).read())


def recent(spark: SparkSession, log: str, *, limit: int = 5) -> DataFrame:
    """Show the most recently logged estimates."""
    return get_latest_entries(PredictionLog(spark, log).read(), limit)


def latency(spark: SparkSession, events: str) -> DataFrame:
    """Summarize the valuation endpoint's latency, errors and throughput from its events."""
    return latency_summary(read_rows(spark, events, schemas.VISITOR_EVENTS))


def import_log(spark: SparkSession, jsonl: str, log: str) -> DataFrame:
    """Idempotently import legacy JSON Lines prediction logs and summarize the resulting log."""
    PredictionLog(spark, log).import_files(jsonl)
    return usage(spark, log)


def drift_report(
    spark: SparkSession,
    log: str,
    report: str,
    *,
    ledger: str,
    warehouse: str | None = None,
    cache: str | None = None,
    alpha: float = SIGNIFICANCE,
    drivers: bool = False,
) -> DataFrame:
    """Publish a prediction log's drift report and show its summary, or its drivers with --drivers."""
    predictions_df = PredictionLog(spark, log).read()
    runs = Ledger(spark, ledger).lines()
    analysis_catalog = Analyses.open(spark, warehouse, cache)
    tables = write_drift_report(predictions_df, analysis_catalog, runs, report, alpha)
    return (
        tables["drivers"].orderBy("driver_rank")
        if drivers
        else get_summary_with_districts(tables)
    )


def readout(spark: SparkSession, events: str, report: str) -> DataFrame:
    """Publish the treatment effect, guardrail metrics and decision for each A/B experiment."""
    readout_df = build_experiment_readout(
        read_rows(spark, events, schemas.VISITOR_EVENTS)
    )
    return Store(spark, report).replace("readout", readout_df)


def launch(
    spark: SparkSession,
    csv_folder: str,
    site: str,
    *,
    exp_id: str = "launch",
    skip_cv: bool = False,
) -> None:
    """Set up a site: build its warehouse, and publish a model, its error report and the cache."""
    Site(spark, site, with_cv=not skip_cv).build(csv_folder, exp_id)


def refresh(
    spark: SparkSession,
    csv_folder: str,
    site: str,
    *,
    tolerance: float = TOLERANCE,
    skip_cv: bool = False,
) -> DataFrame:
    """Run a site's monthly refresh. If the new model is blocked, fail after loading the files."""
    deployment = Site(spark, site, with_cv=not skip_cv)
    with (
        scratch_scope(),
        Store(spark, f"{site}/arrivals").publish(full=True) as landing_version,
    ):
        raw_layer = write_raw_layer(
            read_csv_records(spark, csv_folder), landing_version
        )
    report_df = deployment.refresh(raw_layer, tolerance=tolerance)
    report_row = report_df.first()
    if report_row.n_new_snapshots and not report_row.published:
        raise ReleaseBlocked(
            f"the error rose from {report_row.old_mae:.0f} to {report_row.new_mae:.0f}"
        )
    return report_df


def stream(
    spark: SparkSession,
    table: str,
    inbox: str,
    location: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update a table by streaming files from a landing directory (CSV for crawls, else Parquet)."""
    return _lookup_choice("table", table, _STREAMS)(spark, location).run(inbox, every)


def stream_drift(
    spark: SparkSession,
    inbox: str,
    location: str,
    *,
    warehouse: str | None = None,
    cache: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the daily drift status from a stream of predictions."""
    return DistrictDrift(spark, location, Analyses.open(spark, warehouse, cache)).run(
        inbox, every
    )


def stream_estimates(
    spark: SparkSession,
    inbox: str,
    log: str,
    *,
    warehouse: str,
    model: str,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of valuation requests and write the results to a prediction log."""
    return EstimateRequests(spark, log, Warehouse.open(spark, warehouse), model).run(
        inbox, every
    )


def superseded(spark: SparkSession, location: str) -> DataFrame:
    """List the directories of a store's superseded versions so they can be deleted."""
    versions = [
        (version.number, version.path)
        for version in Store(spark, location).superseded()
    ]
    return create_literal_df(spark, versions, "version int, folder string")


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"gablemark.{package}.queries")
        for function_name, function in getmembers(module, isfunction):
            if function.__module__ == module.__name__ and not function_name.startswith(
                "_"
            ):
                queries[function_name] = function
    return _lookup_choice("query", name, queries)(spark, data_dir)


COMMANDS = (
    plan_fetch,
    check_upstream,
    inspect,
    build_warehouse,
    adopt,
    merge,
    show,
    turnover,
    sql,
    export_cache,
    train,
    tune,
    compare_models,
    time_split,
    importance,
    error_report,
    show_errors,
    gate,
    estimate,
    similar,
    health,
    usage,
    recent,
    latency,
    import_log,
    drift_report,
    readout,
    launch,
    refresh,
    stream,
    stream_drift,
    stream_estimates,
    superseded,
    query,
)


def _lookup_choice[T](kind: str, name: str, choices: dict[str, T]) -> T:
    if name not in choices:
        raise LookupError(
            f"no {kind} is called {name}; there are {', '.join(sorted(choices))}"
        )
    return choices[name]
