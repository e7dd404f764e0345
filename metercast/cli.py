"""The command line: `python -m metercast --data FOLDER --workspace FOLDER <job>`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from metercast.domains import CONSUMPTION, domain_named
from metercast.ml.meter_models import DEFAULT_FAMILY
from metercast.operators import purge_filters
from metercast.operators.calendar import SCHOOL_ZONES
from metercast.operators.columns import with_standard_names
from metercast.operators.drift_verdicts import DEFAULT_LIMITS, DriftLimits
from metercast.operators.promotion import METRIC_PRIORITY
from metercast.operators.scoring import PROD
from metercast.plans import (
    enrichment,
    experiments,
    inference,
    ingestion,
    monitoring,
    preparation,
    retraining,
    store_maintenance,
    training,
)
from metercast.plans.daily_cycle import DailyCycle
from metercast.plans.store_metrics import store_metrics_table
from metercast.queries.catalog import all_queries
from metercast.session import build_session
from metercast.sources.files import load_table, read_columns
from metercast.sources.inboxes import DropFolder
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace
from metercast.streaming import monitor_streams, request_streams, store_streams

Arguments = argparse.Namespace
Job = Callable[[Workspace, Tables, Arguments], DataFrame | None]

# Each stream, the table that it reads as a stream, and the tables that it looks things up in.
STREAMS = {
    "actuals": (store_streams.stream_actuals, "meter_readings"),
    "store-writes": (store_streams.stream_store_writes, "store_writes"),
    "all-writes": (store_streams.stream_all_writes, "store_writes"),
    "metrics": (monitor_streams.stream_metrics, "prediction_store"),
    "day-verdicts": (monitor_streams.stream_day_verdicts, "prediction_store", "meters"),
    "outages": (monitor_streams.stream_outages, "meter_readings"),
    "scores": (request_streams.stream_scores, "scoring_requests"),
    "request-drift": (
        request_streams.stream_request_drift,
        "scoring_requests",
        "train_history",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.workspace is None and args.job is not query:
        parser.error("this job keeps what it writes in a workspace: pass --workspace")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    tables = Tables(spark, args.data)
    result = args.job(
        Workspace(spark, args.workspace).started_from(tables), tables, args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metercast", description="Half-hourly energy forecasting on Spark."
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--workspace",
        help="folder for everything that jobs write; only `query` needs none",
    )
    parser.add_argument(
        "--output",
        help="new folder for the job's result as Parquet (default: show the first rows)",
    )
    parser.add_argument(
        "--now",
        type=inference.parse_start,
        default=datetime.now(),
        help="'yyyy-MM-dd HH:mm'",
    )
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job) -> argparse.ArgumentParser:
        own = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        return own

    for job in (ingest_actuals, ingest_weather, import_store, apply_writes):
        add(job)

    add(cycle).add_argument("--domain", type=domain_named, default=CONSUMPTION)

    own = add(ingest_folder)
    own.add_argument("folder")
    own.add_argument("archive")
    own.add_argument("--pattern", default="*.csv")
    own.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    own = add(calendar)
    own.add_argument(
        "--span", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    own.add_argument("--zones", nargs="+", default=SCHOOL_ZONES)

    own = add(prepare)
    own.add_argument("--domain", type=domain_named, default=CONSUMPTION)
    source = own.add_mutually_exclusive_group()
    source.add_argument(
        "--first", action="store_true", help="start from the raw readings"
    )
    source.add_argument(
        "--reference", help="Parquet table to start from while nothing is prepared"
    )

    own = add(train)
    own.add_argument("--domain", type=domain_named, default=CONSUMPTION)
    own.add_argument("--snapshot", help="training table (default: the domain's latest)")
    own.add_argument("--family", choices=training.ALL_FAMILIES, default=DEFAULT_FAMILY)
    own.add_argument(
        "--metrics",
        nargs="+",
        default=METRIC_PRIORITY,
        help="the first one that is logged decides",
    )
    own.add_argument("--min-improvement", type=float, default=0.0, help="in percent")

    add(retrain).add_argument(
        "--meters",
        nargs="+",
        default=[],
        help="retrain these too, whatever the rules say",
    )

    add(backtest).add_argument(
        "table", help="Parquet or CSV feature table with actual values"
    )

    add(promote).add_argument(
        "--min-improvement", type=float, default=0.0, help="in percent"
    )

    own = add(forecast)
    own.add_argument("--days", type=int, default=3)
    own.add_argument("--samples-per-day", type=int, default=48)
    own.add_argument("--alias", default=PROD)
    own.add_argument("--domain", type=domain_named, default=CONSUMPTION)

    own = add(backfill)
    own.add_argument("start", help="'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm'")
    own.add_argument("--days", type=int, default=3)
    own.add_argument("--features-only", action="store_true")

    add(select_model).add_argument("table", help="Parquet or CSV training table")

    own = add(score)
    own.add_argument("table", help="Parquet or CSV feature table")
    own.add_argument(
        "--selected",
        metavar="DOMAIN",
        help="use the domain's model from select-model instead",
    )

    own = add(monitor)
    own.add_argument("reference")
    own.add_argument("current")
    own.add_argument("--domain", type=domain_named, default=CONSUMPTION)
    for name, default in vars(DEFAULT_LIMITS).items():
        own.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )

    own = add(purge)
    own.add_argument("--dry-run", action="store_true")
    own.add_argument("--min", type=float, help="lower bound for --outliers")
    own.add_argument("--max", type=float, help="upper bound for --outliers")
    one_filter = own.add_mutually_exclusive_group(required=True)
    one_filter.add_argument(
        "--between", nargs=2, type=inference.parse_start, metavar=("START", "END")
    )
    one_filter.add_argument("--model-version")
    one_filter.add_argument("--run-id")
    one_filter.add_argument("--null-actuals", action="store_true")
    one_filter.add_argument("--outliers", action="store_true")
    one_filter.add_argument("--ids", nargs="+", type=int)

    own = add(stream)
    own.add_argument("name", choices=STREAMS)
    own.add_argument(
        "--every",
        help="keep running at this interval (default: stop when all data is read)",
    )
    own.add_argument("--files-per-batch", type=int, default=Tables.files_per_batch)
    own.add_argument(
        "--patience",
        default="2 days",
        help="for day-verdicts: how long a day waits for late pairs",
    )

    add(store_metrics).add_argument(
        "--every", help="keep following the store at this interval"
    )

    add(query).add_argument("name", choices=all_queries(), metavar="name")
    return parser


def cycle(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Run or resume the whole daily cycle."""
    return DailyCycle(workspace, tables, args.now, args.domain).run()


def ingest_folder(
    workspace: Workspace, tables: Tables, args: Arguments
) -> DataFrame | None:
    """Write a drop folder's files into the store and archive them."""
    if args.every is None:
        return ingestion.ingest_drop_folder(
            workspace, args.folder, args.archive, args.pattern
        )
    inbox = DropFolder(tables.spark, args.folder, args.archive, args.pattern)
    return store_streams.stream_drop_files(
        workspace, inbox, args.every
    ).awaitTermination()


def ingest_actuals(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Give yesterday's forecasts their actual values from the files that are not archived yet."""
    inbox = ingestion.get_drop_table_inbox(workspace, tables)
    return ingestion.ingest_daily_actuals(workspace, inbox.pending(), args.now, inbox)


def ingest_weather(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Store the weather service's answers as Parquet and CSV."""
    return enrichment.ingest_weather(workspace, tables["weather_payloads"])


def calendar(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Write the half-hourly holiday calendar."""
    return enrichment.publish_calendar(workspace, tables, args.span, args.zones)


def prepare(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Publish a domain's next training snapshot."""
    if args.first:
        return preparation.prepare_first_snapshot(workspace, tables, args.domain)
    if args.reference:
        workspace.snapshots(args.domain.name).adopt(args.reference)
    return preparation.prepare_incremental_snapshot(
        workspace, tables, args.now.date(), args.domain
    )


def train(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Train, register and promote every meter's model."""
    latest = workspace.snapshots(args.domain.name).latest()
    if not (args.snapshot or latest):
        raise SystemExit(
            f"Nothing is prepared for {args.domain.name}; run prepare or pass --snapshot"
        )
    snapshot = _load(tables, args.snapshot or latest.path)
    rules = args.metrics, args.min_improvement
    path = None if args.snapshot else latest.path
    return training.train_and_register(
        workspace, snapshot, args.now, args.family, args.domain, *rules, path
    )


def retrain(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Retrain the meters whose models are poor or a week old, and promote those that are no worse."""
    return retraining.retrain_by_rules(
        workspace, tables, args.now, requested=args.meters
    )


def backtest(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Score every registered version on the same rows, and say which are no worse than production."""
    return retraining.backtest_versions(workspace, _load(tables, args.table))


def select_model(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Choose and save each domain's best shared model: linear, random forest or boosted trees."""
    return experiments.select_models(
        workspace, _load(tables, args.table), tables["meters"]
    )


def promote(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Promote each meter's newest version if it beats production."""
    return training.promote_models(workspace, [args.min_improvement])


def forecast(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Forecast the coming days and store the forecasts."""
    horizon = args.days, args.samples_per_day
    return inference.forecast_and_store(
        workspace, tables, args.now, *horizon, args.alias, args.domain
    )


def backfill(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Forecast past days again."""
    return inference.backfill_forecasts(
        workspace, tables, args.start, args.now, args.days, args.features_only
    )


def score(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Score a feature table with the production models."""
    rows = _load(tables, args.table)
    if args.selected is None:
        return inference.score_table(workspace, rows)
    return experiments.score_with_selected(
        workspace, rows, tables["meters"], domain_named(args.selected)
    )


def monitor(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Test every meter for drift between two Parquet tables."""
    wanted = ["entity_id", *args.domain.training_columns]
    sides = (
        read_columns(tables.spark, path, wanted)
        for path in (args.reference, args.current)
    )
    limits = DriftLimits(args.psi, args.relative_change, args.min_current_rows)
    return monitoring.monitor_drift(workspace, *sides, args.now, limits, args.domain)


def import_store(workspace: Workspace, tables: Tables, args: Arguments) -> None:
    """Copy the input prediction store into the workspace by day, so that jobs read only their days."""
    workspace.store.take_over_base()


def apply_writes(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Apply the waiting writes to the store."""
    return store_maintenance.replay_writes(workspace, tables["store_writes"], args.now)


def purge(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Delete store rows by one filter."""
    if args.between:
        chosen = purge_filters.by_date_range(args.between)
    elif args.model_version is not None:
        chosen = purge_filters.by_model_version(args.model_version)
    elif args.run_id is not None:
        chosen = purge_filters.by_run_id(args.run_id)
    elif args.null_actuals:
        chosen = purge_filters.null_actuals()
    elif args.outliers:
        chosen = purge_filters.outliers(args.min, args.max)
    else:
        chosen = purge_filters.by_ids(
            tables.spark.createDataFrame(args.ids, "bigint").toDF("prediction_id")
        )
    return store_maintenance.purge(workspace, chosen, args.dry_run)


def stream(workspace: Workspace, tables: Tables, args: Arguments) -> None:
    """Run a stream over an input table, from where it last stopped."""
    start, streamed, *looked_up = STREAMS[args.name]
    lookups = (tables[name] for name in looked_up)
    options = {"patience": args.patience} if args.name == "day-verdicts" else {}
    rows = replace(tables, files_per_batch=args.files_per_batch).stream(streamed)
    start(workspace, rows, *lookups, every=args.every, **options).awaitTermination()


def store_metrics(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Bring the daily accuracy metrics up to date with the workspace's store."""
    monitor_streams.start_store_metrics_stream(workspace, args.every).awaitTermination()
    return store_metrics_table(workspace).read()


def query(workspace: Workspace, tables: Tables, args: Arguments) -> DataFrame:
    """Run a ready-made query. It changes nothing."""
    return all_queries()[args.name](tables.spark, tables.folder)


def _load(tables: Tables, path: str) -> DataFrame:
    rows = load_table(tables.spark, path)
    if rows is None:
        raise SystemExit(f"{path} is absent or empty")
    return with_standard_names(rows)
