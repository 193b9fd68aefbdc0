"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from stockyard.functions.times import utc_now
from stockyard.operators.warehouse.calendar import Calendar
from stockyard.plans import (
    catalogue_load,
    marts,
    master_data,
    monitoring,
    raw_layer,
    star_schema,
    warehouse,
)
from stockyard.plans.star_refresh import build_refresh_report, refresh_star_schema
from stockyard.presets.catalogue import FEEDS
from stockyard.presets.warehouse import CALENDAR, DIMENSIONS, HOUSE_BRAND
from stockyard.queries.index import QUERIES
from stockyard.session import build_session
from stockyard.sources.exports import export_csv, export_jdbc
from stockyard.sources.landing import is_parquet_landing
from stockyard.sources.logs import stream_log_files
from stockyard.sources.store import ConflictError, Store
from stockyard.sources.tables import (
    InputTables,
    MissingTableError,
    TableSource,
    stream_table,
)
from stockyard.streaming import catalogue, logs, ranges, sales, windows

log = logging.getLogger(__name__)

_DIMENSIONS = {dimension.subject: dimension for dimension in DIMENSIONS}

_TELEMETRY_STREAMS = {
    "rollup": ("statsd_events", windows.start_metric_rollup),
    "rates": ("metric_samples", ranges.start_counter_rates),
    "alerts": ("metric_samples", ranges.start_alerts),
    "groups": ("alert_events", windows.start_alert_groups),
}


def run_warehouse(store: Store, args: Namespace) -> None:
    """Build the five marts from CSV extracts. Reuse the same --run-time to resume an interrupted run."""
    sizes_df = warehouse.run_warehouse(
        args.source, store, args.run_time, Calendar(*args.calendar), args.house_brand
    )
    sizes_df.show(truncate=False)


def load_raw(store: Store, args: Namespace) -> None:
    """Reload the raw tables from the CSV extracts."""
    raw_layer.load_raw_layer(args.source, store, args.run_time).groupBy(
        "table_name", "status"
    ).count().show()


def rebuild_star(store: Store, args: Namespace) -> None:
    """Rebuild the dimensions and facts from the raw tables."""
    star_schema.rebuild_star_schema(
        store, args.run_time, _get_table_source(store, args), Calendar(*args.calendar)
    ).show()


def refresh_star(store: Store, args: Namespace) -> None:
    """Incrementally load new raw rows into the dimensions and facts, and repair facts with late-arriving dimensions."""
    refresh_star_schema(
        store, args.run_time, _get_table_source(store, args), Calendar(*args.calendar)
    )
    build_refresh_report(store).filter("new_lines + repaired_lines > 0").show()


def rebuild_mart(store: Store, args: Namespace) -> None:
    """Rebuild one mart from the stored facts and dimensions."""
    marts.rebuild_mart(
        store,
        args.mart,
        args.run_time,
        calendar=Calendar(*args.calendar),
        house_brand=args.house_brand,
    )


def replace_day(store: Store, args: Namespace) -> None:
    """Reload one day of the sales fact from the raw sales."""
    sales_df = _get_table_source(store, args).read("raw_sales")
    star_schema.replace_sales_day(
        store, args.sales_day, sales_df, args.run_time, Calendar(*args.calendar)
    )


def refresh_brands(store: Store, args: Namespace) -> None:
    """Rebuild the brand mart for the days that have new sales lines."""
    sales_df = _get_table_source(store, args).read("raw_sales")
    rebuilt_days = marts.refresh_brand_mart(
        store, sales_df, args.run_time, calendar=Calendar(*args.calendar)
    )
    log.info("Rebuilt %d days", len(rebuilt_days))


def merge_history(store: Store, args: Namespace) -> None:
    """Merge a raw master table into an SCD Type 2 dimension."""
    dimension = _DIMENSIONS[args.subject]
    master_data.merge_dimension_history(
        store, dimension, _get_table_source(store, args).read(dimension.raw.name)
    )


def upsert(store: Store, args: Namespace) -> None:
    """Upsert a raw master table into a dimension with stable surrogate keys."""
    dimension = _DIMENSIONS[args.subject]
    changes_df = master_data.upsert_dimension(
        store, dimension, _get_table_source(store, args).read(dimension.raw.name)
    )
    changes_df.groupBy("change_type").count().show()


def load_catalogue(store: Store, args: Namespace) -> None:
    """Load supplier files into the catalogue, then fail if any file was rejected or unreadable."""
    summary = catalogue_load.load_catalogue(
        args.source, store, args.run_time, day=args.day, resume=args.resume
    )
    log.info("%s", summary)
    summary.check()


def load_file(store: Store, args: Namespace) -> None:
    """Load a single object from the bucket into the catalogue as a file of the given feed."""
    request_df = store.spark.sql(
        "SELECT ? AS object_key, ? AS source_system", [args.key, args.feed]
    )
    catalogue_load.load_named_files(
        args.source, store, args.run_time, request_df
    ).check()


def export_events(store: Store, args: Namespace) -> None:
    """Convert scheduler events into labelled time series."""
    monitoring.export_event_series(
        store, _get_table_source(store, args).read("statsd_events")
    )


def evaluate_alerts(store: Store, args: Namespace) -> None:
    """Evaluate all alert rules over the metric samples, and group firing and resolved alerts for notification."""
    monitoring.run_alerting(
        store, _get_table_source(store, args).read("metric_samples")
    )


def stream_telemetry(store: Store, args: Namespace) -> None:
    """Stream a Parquet folder into event rollups, counter rates, the alert history or alert groups."""
    table, start_query = _TELEMETRY_STREAMS[args.result]
    stream_df = stream_table(store.spark, table, args.source, args.files_per_batch)
    start_query(
        stream_df, store, lateness=args.lateness, every=args.every
    ).awaitTermination()


def stream_logs(store: Store, args: Namespace) -> None:
    """Stream and label log records from a Parquet folder, or from shipped log files with --text."""
    if args.text:
        logs_df = stream_log_files(store.spark, args.source, args.files_per_batch)
    else:
        logs_df = stream_table(
            store.spark, "log_lines", args.source, args.files_per_batch
        )
    logs.start_labelled_logs(logs_df, store, every=args.every).awaitTermination()


def stream_sales(store: Store, args: Namespace) -> None:
    """Stream a Parquet folder of raw sales lines into the warehouse mart."""
    sales_df = stream_table(store.spark, "raw_sales", args.source, args.files_per_batch)
    calendar = Calendar(*args.calendar)
    sales.start_warehouse_mart(
        sales_df, store, utc_now(), calendar=calendar, every=args.every
    ).awaitTermination()


def stream_catalogue(store: Store, args: Namespace) -> None:
    """Load supplier files as they arrive."""
    if is_parquet_landing(args.source):
        files_df = stream_table(
            store.spark, "landing_files", args.source, args.files_per_batch
        )
        catalogue.start_catalogue_load(
            files_df, store, every=args.every
        ).awaitTermination()
    else:
        catalogue.watch_bucket(args.source, store, every=args.every).awaitTermination()


def report(store: Store, args: Namespace) -> None:
    """Run a predefined query over a folder of input tables, and store the result as report_<query>."""
    store.replace(
        f"report_{args.query}", QUERIES[args.query](store.spark, args.source)
    ).show()


def export(store: Store, args: Namespace) -> None:
    """Write a stored table to a new CSV folder, or append it to the table of the same name at a jdbc: URL."""
    df = store.read(args.table).filter(args.where)
    if args.target.startswith("jdbc:"):
        export_jdbc(df, args.target, args.table)
    else:
        export_csv(df, args.target)


def _get_table_source(store: Store, args: Namespace) -> TableSource:
    return InputTables(store.spark, args.inputs) if args.inputs else store


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "source": {"help": "the folder or bucket to read"},
        "mart": {"choices": marts.MARTS},
        "sales_day": {"type": date.fromisoformat},
        "subject": {"choices": _DIMENSIONS},
        "result": {"choices": _TELEMETRY_STREAMS},
        "query": {"choices": QUERIES, "metavar": "query", "help": "one of those below"},
        "key": {},
        "feed": {"choices": [feed.name for feed in FEEDS]},
        "table": {},
        "target": {},
        "--inputs": {
            "help": "a folder of <table>.parquet to read instead of the store's own tables"
        },
        "--run-time": {
            "type": _moment,
            "default": utc_now(),
            "help": "the time to stamp; UTC unless it has a zone",
        },
        "--calendar": {
            "type": date.fromisoformat,
            "nargs": 2,
            "default": (CALENDAR.first, CALENDAR.last),
        },
        "--house-brand": {"default": HOUSE_BRAND},
        "--day": {"type": date.fromisoformat, "help": "load only this day's folders"},
        "--resume": {
            "action": "store_true",
            "help": "pass over the files that earlier runs dealt with",
        },
        "--where": {
            "default": "true",
            "help": "an SQL condition on the rows to export",
        },
        "--text": {"action": "store_true"},
        "--every": {
            "type": _seconds,
            "help": "seconds between batches; without it, catch up and stop",
        },
        "--lateness": {
            "type": _seconds,
            "help": "set aside rows that are more seconds late; no limit without it",
        },
        "--files-per-batch": {"type": int},
    }
    streaming_options = ("--every", "--files-per-batch")
    commands = {
        run_warehouse: ("source", "--run-time", "--calendar", "--house-brand"),
        load_raw: ("source", "--run-time"),
        rebuild_star: ("--inputs", "--run-time", "--calendar"),
        refresh_star: ("--inputs", "--run-time", "--calendar"),
        rebuild_mart: ("mart", "--run-time", "--calendar", "--house-brand"),
        replace_day: ("sales_day", "--inputs", "--run-time", "--calendar"),
        refresh_brands: ("--inputs", "--run-time", "--calendar"),
        merge_history: ("subject", "--inputs"),
        upsert: ("subject", "--inputs"),
        load_catalogue: ("source", "--run-time", "--day", "--resume"),
        load_file: ("source", "key", "feed", "--run-time"),
        export_events: ("--inputs",),
        evaluate_alerts: ("--inputs",),
        stream_telemetry: ("result", "source", "--lateness", *streaming_options),
        stream_logs: ("source", "--text", *streaming_options),
        stream_sales: ("source", "--calendar", *streaming_options),
        stream_catalogue: ("source", *streaming_options),
        report: ("query", "source"),
        export: ("table", "target", "--where"),
    }
    parser = ArgumentParser(prog="stockyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in commands.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--store", required=True, help="the folder in which tables are published"
        )
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
        if command is report:
            subparser.formatter_class = RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {inspect.getdoc(query)}"
                for name, query in QUERIES.items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockyard").setLevel(logging.INFO)
    try:
        args.command(Store(build_session(), args.store), args)
    except (
        catalogue_load.LoadError,
        ConflictError,
        FileNotFoundError,
        MissingTableError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
