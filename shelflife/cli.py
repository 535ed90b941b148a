"""Run product warehouse jobs. Each command prints its report as one line of JSON."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trim

from shelflife import schemas
from shelflife.functions.clock import run_time
from shelflife.operators import scd2
from shelflife.operators.versions import get_versions_for_key
from shelflife.plans import (
    backlog,
    corrections,
    daily,
    ingest,
    marts,
    publish,
    rebuild,
    restore,
    smoke,
    sql_scripts,
)
from shelflife.plans.adoption import adopt_fields
from shelflife.plans.compaction import TARGET_FILE_BYTES, compact_days
from shelflife.plans.ingest_inferred import ingest_inferred
from shelflife.plans.late import take_in_late_days
from shelflife.plans.retries import ingest_with_retries
from shelflife.plans.rollback import roll_back
from shelflife.plans.sketching import store_id_sketches
from shelflife.plans.staging import stage
from shelflife.plans.summary import rebuild_summary
from shelflife.queries.directory import all_queries
from shelflife.reports import REPORTS, run_report
from shelflife.serving import SERVING_TABLES, DatabaseStore, ParquetStore, ServingStore
from shelflife.session import build_session, temporary_scratch
from shelflife.sources import http, jdbc
from shelflife.sources.tables import Table
from shelflife.streaming import alerts, categories, products
from shelflife.streaming.ingest import land_responses
from shelflife.streaming.runner import await_all
from shelflife.warehouse import Warehouse

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], object]

_STREAMS = {
    "ingest": (land_responses, schemas.RESPONSE),
    "dedup": (products.deduplicate_feed, schemas.FEED),
    "staging": (products.maintain_staging, schemas.FEED),
    "history": (products.maintain_history, schemas.FEED),
    "daily-prices": (categories.maintain_daily_prices, schemas.FEED),
    "summary": (categories.maintain_summary, schemas.FEED),
    "alerts": (alerts.watch_prices, schemas.FEED),
}

_ARGUMENTS = {
    "--root": {
        "required": True,
        "help": "the warehouse's folder, on any file system that Hadoop knows",
    },
    "--name": {
        "default": "shop",
        "help": "the start of the warehouse's namespace names (default: %(default)s)",
    },
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "default: today, in UTC",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the run time; UTC unless it has an offset",
    },
    "--url": {"nargs": "+", "default": [], "help": "addresses to fetch"},
    "--url-file": {"help": "a text file or folder with one address to fetch per line"},
    "--fetch-tasks": {
        "type": int,
        "help": "tasks that fetch, four addresses at a time (default: one per core)",
    },
    "--responses": {
        "help": "Parquet files of answers fetched elsewhere (default: the warehouse's own log)"
    },
    "--strict": {
        "action": "store_true",
        "help": "land nothing unless every page's last answer is usable",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "land every field that was sent, not only the declared ones",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the daily prices instead of merging into them",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "send only what can have changed since",
    },
    "--table-options": {
        "default": "",
        "help": "text to end CREATE TABLE with; {sort_key} stands for the sort columns",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "leave earlier days to other jobs",
    },
    "--changes": {
        "action": "store_true",
        "help": "send only what has been rewritten since the last publication",
    },
    "--tries": {"type": int, "default": 3, "help": "default: %(default)s"},
    "--pause": {
        "type": float,
        "default": 60,
        "metavar": "SECONDS",
        "help": "between tries (default: %(default)s)",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size to aim at (default: %(default)s)",
    },
    "--where": {"required": True, "help": "a SQL condition"},
    "--set": {"required": True, "nargs": "+", "metavar": "COLUMN=SQL"},
    "--source": {
        "help": "a folder that Parquet files arrive in (default: the warehouse's raw products)"
    },
    "--every": {
        "help": "an interval like '1 minute' (default: take in what has arrived and stop)"
    },
    "--scripts": {"help": "a folder of .sql files to run on the published tables"},
    "--data": {"required": True, "help": "a folder of <dataset>.parquet"},
    "--datasets": {
        "nargs": "+",
        "choices": restore.DATASETS,
        "default": restore.DATASETS,
        "help": "default: all",
    },
    "--output": {"help": "a new folder to write the whole result to"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "the number of rows to show without --output",
    },
    "days": {"nargs": "+", "type": date.fromisoformat, "metavar": "day"},
    "edits": {"help": "a Parquet file or folder"},
    "fields": {
        "nargs": "+",
        "metavar": "path=type",
        "help": "like shipping.weight_kg=double",
    },
    "moment": {"type": datetime.fromisoformat, "help": "UTC unless it has an offset"},
    "product_id": {"type": int},
    "statement": {},
    "stream": {"choices": list(_STREAMS)},
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "query": {
        "choices": list(all_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
}
_WAREHOUSE_ARGS = ("--root", "--name")
_RESPONSE_ARGS = (
    "--days",
    "--as-of",
    "--url",
    "--url-file",
    "--fetch-tasks",
    "--responses",
)
_OUTPUT_ARGS = ("--output", "--rows")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command(
    "run",
    *_WAREHOUSE_ARGS,
    *_RESPONSE_ARGS,
    "--strict",
    "--infer-schema",
    "--scripts",
    "--table-options",
)
def _run(spark: SparkSession, options: Options) -> object:
    """Run the five daily jobs in order, from API responses to the category summary."""
    warehouse = _get_warehouse(spark, options)
    responses = _load_responses(warehouse, options)
    store = _get_serving_store(warehouse, options)
    run_kwargs = {
        name: getattr(options, name) for name in ("strict", "infer_schema", "scripts")
    }
    return daily.run_days(
        warehouse, responses, _days(options), store, options.as_of, **run_kwargs
    )


@_register_command(
    "ingest", *_WAREHOUSE_ARGS, *_RESPONSE_ARGS, "--strict", "--infer-schema"
)
def _ingest(spark: SparkSession, options: Options) -> object:
    """Job 1: flatten API responses into raw files, partitioned by day."""
    warehouse = _get_warehouse(spark, options)
    ingest_fn = ingest_inferred if options.infer_schema else ingest.ingest
    return ingest_fn(
        _load_responses(warehouse, options),
        warehouse.raw.root,
        _days(options),
        options.as_of,
        options.strict,
    )


@_register_command(
    "retry",
    *_WAREHOUSE_ARGS,
    "--as-of",
    "--url",
    "--url-file",
    "--fetch-tasks",
    "--tries",
    "--pause",
)
def _ingest_with_retry(spark: SparkSession, options: Options) -> object:
    """Job 1, all or nothing: retry the day's ingestion until one attempt fetches every page."""
    urls_per_attempt = [_read_urls(spark, options)] * options.tries
    root = _get_warehouse(spark, options).raw.root
    attempts = ingest_with_retries(
        urls_per_attempt,
        root,
        options.as_of.date(),
        None,
        options.pause,
        tasks=options.fetch_tasks,
    )
    if not any(attempt.landed for attempt in attempts):
        raise SystemExit(f"no try has landed: {json.dumps(_to_serializable(attempts))}")
    return attempts


@_register_command("stage", *_WAREHOUSE_ARGS, "--days", "--as-of")
def _stage(spark: SparkSession, options: Options) -> object:
    """Job 2: upsert raw daily partitions into the staging table of current products."""
    return stage(_get_warehouse(spark, options), _days(options), options.as_of)


@_register_command("marts", *_WAREHOUSE_ARGS, "--as-of", "--full-refresh")
def _build_marts(spark: SparkSession, options: Options) -> object:
    """Job 3: snapshot the history and merge today's category prices."""
    return marts.build_marts(
        _get_warehouse(spark, options), options.as_of, options.full_refresh
    )


@_register_command(
    "publish", *_WAREHOUSE_ARGS, "--since", "--changes", "--table-options"
)
def _publish(spark: SparkSession, options: Options) -> object:
    """Job 4: refresh the serving tables from the marts."""
    warehouse = _get_warehouse(spark, options)
    if options.changes:
        return publish.publish_changes(
            warehouse, _get_serving_store(warehouse, options)
        )
    return publish.publish(
        warehouse, _get_serving_store(warehouse, options), since=options.since
    )


@_register_command("summary", *_WAREHOUSE_ARGS, "--as-of", "--table-options")
def _rebuild_summary(spark: SparkSession, options: Options) -> object:
    """Job 5: rebuild the category summary from the published history."""
    return {
        "categories": rebuild_summary(
            _get_serving_store(_get_warehouse(spark, options), options), options.as_of
        )
    }


@_register_command(
    "scripts", *_WAREHOUSE_ARGS, "--scripts", "--as-of", "--table-options"
)
def _run_scripts(spark: SparkSession, options: Options) -> object:
    """Derive tables from the published ones with a folder of SQL scripts, by default the bundled summaries."""
    warehouse = _get_warehouse(spark, options)
    folder = options.scripts or sql_scripts.BUNDLED_SCRIPTS
    _open_tables(warehouse)
    return sql_scripts.run_on_published(
        warehouse, _get_serving_store(warehouse, options), folder, options.as_of.date()
    )


@_register_command("backlog", *_WAREHOUSE_ARGS, "--first-day")
def _process_backlog(spark: SparkSession, options: Options) -> object:
    """Load and snapshot every pending raw partition, resuming where the last run stopped."""
    warehouse = _get_warehouse(spark, options)
    return {"steps": backlog.Backlog(warehouse, warehouse.raw, options.first_day).run()}


@_register_command("backfill", *_WAREHOUSE_ARGS)
def _backfill(spark: SparkSession, options: Options) -> object:
    """Rebuild the history table from all raw partitions, replacing its contents."""
    warehouse = _get_warehouse(spark, options)
    return {"versions": rebuild.backfill_history(warehouse, warehouse.raw.dumps())}


@_register_command("late", "days", *_WAREHOUSE_ARGS)
def _process_late_arrivals(spark: SparkSession, options: Options) -> object:
    """Update staging and history with late-arriving rows from previously loaded raw partitions."""
    return {
        "products_rebuilt": take_in_late_days(
            _get_warehouse(spark, options), options.days
        )
    }


@_register_command("roll-back", "moment", *_WAREHOUSE_ARGS)
def _roll_back(spark: SparkSession, options: Options) -> object:
    """Roll back the loads, snapshots and daily prices after a given timestamp."""
    return roll_back(_get_warehouse(spark, options), options.moment)


@_register_command("adopt", "fields", *_WAREHOUSE_ARGS)
def _promote_fields(spark: SparkSession, options: Options) -> object:
    """Promote raw payload fields to staging table columns."""
    field_types = dict(field.split("=", 1) for field in options.fields)
    return {"staged_rows": adopt_fields(_get_warehouse(spark, options), field_types)}


@_register_command("compact", "days", *_WAREHOUSE_ARGS, "--file-bytes")
def _compact(spark: SparkSession, options: Options) -> object:
    """Compact small files in raw daily partitions."""
    return compact_days(
        spark, _get_warehouse(spark, options).raw.root, options.days, options.file_bytes
    )


@_register_command("restore", *_WAREHOUSE_ARGS, "--data", "--datasets")
def _restore(spark: SparkSession, options: Options) -> object:
    """Initialise a warehouse from a folder of exported datasets."""
    return restore.restore(
        _get_warehouse(spark, options), options.data, options.datasets
    )


@_register_command("repair", *_WAREHOUSE_ARGS)
def _repair(spark: SparkSession, options: Options) -> object:
    """Repair gaps, overlaps and redundant versions in the history table."""
    return {"versions": rebuild.repair_history(_get_warehouse(spark, options))}


@_register_command("sketch", *_WAREHOUSE_ARGS, "--days", "--as-of")
def _sketch(spark: SparkSession, options: Options) -> object:
    """Store id sketches of raw daily partitions for the approx_distinct_products report."""
    warehouse = _get_warehouse(spark, options)
    return {
        "sketches": store_id_sketches(warehouse, warehouse.raw.dumps(_days(options)))
    }


@_register_command("update", *_WAREHOUSE_ARGS, "--where", "--set")
def _update(spark: SparkSession, options: Options) -> object:
    """Update the staged products that match a condition."""
    assignments = {
        column.strip(): expr(value)
        for column, _, value in (text.partition("=") for text in options.set)
    }
    return {
        "staged_rows": corrections.update_products(
            _get_warehouse(spark, options), options.where, assignments
        )
    }


@_register_command("edit-prices", "edits", *_WAREHOUSE_ARGS)
def _edit_prices(spark: SparkSession, options: Options) -> object:
    """Apply a table of price corrections to the staged products."""
    edits = spark.read.schema(schemas.PRICE_EDIT).parquet(options.edits)
    return {
        "staged_rows": corrections.apply_price_edits(
            _get_warehouse(spark, options), edits
        )
    }


@_register_command("stream", "stream", *_WAREHOUSE_ARGS, "--source", "--every")
def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over a folder of incoming API responses (for ingest) or dump files."""
    warehouse = _get_warehouse(spark, options)
    job, schema = _STREAMS[options.stream]
    if options.source:
        stream_df = spark.readStream.schema(schema).parquet(options.source)
    elif schema == schemas.FEED:
        stream_df = warehouse.raw.stream_dumps()
    else:
        raise SystemExit("the ingest stream needs a --source")
    await_all(job(stream_df, warehouse, options.every))


@_register_command("history", "product_id", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
def _show_history(spark: SparkSession, options: Options) -> None:
    """Show one product's versions, oldest first."""
    history = _get_warehouse(spark, options).history.read()
    _output_result(
        get_versions_for_key(
            history, schemas.PRODUCT, {"product_id": options.product_id}
        ),
        options,
    )


@_register_command("catalog", *_WAREHOUSE_ARGS, "--as-of", *_OUTPUT_ARGS)
def _show_catalog(spark: SparkSession, options: Options) -> None:
    """Show the product catalogue from the history table, as of now or a past timestamp."""
    history = _get_warehouse(spark, options).history.read_recent(options.as_of)
    _output_result(scd2.as_of(history, schemas.PRODUCT, options.as_of), options)


@_register_command("sql", "statement", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query over the warehouse's tables."""
    _open_tables(_get_warehouse(spark, options))
    _output_result(spark.sql(options.statement), options)


@_register_command("report", "report", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
def _run_report(spark: SparkSession, options: Options) -> None:
    """Run an audit, a report or a model on the warehouse."""
    _output_result(run_report(_get_warehouse(spark, options), options.report), options)


@_register_command("query", "query", "--data", *_OUTPUT_ARGS)
def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a report, or try out a job, on a folder of exported datasets."""
    _output_result(all_queries()[options.query](spark, options.data), options)


@_register_command("check", *_WAREHOUSE_ARGS)
def _check(spark: SparkSession, options: Options) -> object:
    """Check that tables can be created, written, read and dropped."""
    return {"rows": smoke.check_installation(_get_warehouse(spark, options))}


@_register_command("expired", *_WAREHOUSE_ARGS)
def _list_expired(spark: SparkSession, options: Options) -> object:
    """List expired folders in the daily jobs' tables without deleting them."""
    return [
        folder
        for table in _open_tables(_get_warehouse(spark, options))
        for folder in table.expired_folders()
    ]


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.root, options.name)


def _days(options: Options) -> list[date]:
    return options.days or [options.as_of.date()]


def _get_serving_store(warehouse: Warehouse, options: Options) -> ServingStore:
    database = jdbc.get_configured_database(warehouse.spark)
    return (
        DatabaseStore(database, options.table_options)
        if database
        else ParquetStore(warehouse)
    )


def _read_urls(spark: SparkSession, options: Options) -> DataFrame:
    urls = http.create_url_df(spark, options.url)
    return (
        urls.union(spark.read.text(options.url_file).where(trim("value") != ""))
        if options.url_file
        else urls
    )


def _load_responses(warehouse: Warehouse, options: Options) -> DataFrame:
    spark, days = warehouse.spark, _days(options)
    if options.url or options.url_file:
        if options.responses or len(days) > 1:
            raise SystemExit(
                "addresses are fetched for one day, and instead of --responses"
            )
        # Strict mode validates only the current attempt's responses.
        urls = _read_urls(spark, options)
        include_previous_attempts = not options.strict
        return ingest.fetch_day(
            urls,
            warehouse.raw.root,
            days[0],
            include_previous_attempts,
            tasks=options.fetch_tasks,
        )
    if options.responses:
        return spark.read.schema(schemas.RESPONSE).parquet(options.responses)
    return warehouse.raw.responses.read_days(days).select(*schemas.RESPONSE.names)


def _open_tables(warehouse: Warehouse) -> list[Table]:
    """Open the daily jobs' tables, which also registers any that are missing from the catalog."""
    serving = [table.open_in(warehouse, "serving") for table in SERVING_TABLES]
    quarantined = [
        publish.quarantine(warehouse, table)
        for table in SERVING_TABLES
        if table.constraints.required
    ]
    layers = [
        warehouse.staging,
        warehouse.history,
        warehouse.daily_prices,
        warehouse.id_sketches,
        warehouse.ledger,
    ]
    return [*layers, *serving, *quarantined]


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _to_serializable(value: object) -> object:
    """Recursively convert dataclasses to dicts, and dates and dict keys to strings, for JSON output."""
    if dataclasses.is_dataclass(value):
        value = vars(value)
    if isinstance(value, dict):
        return {str(key): _to_serializable(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_to_serializable(item) for item in value]
    return value.isoformat() if isinstance(value, date) else value


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each registered command."""
    parser = argparse.ArgumentParser(prog="shelflife", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session configured by ``spark-submit``, falling back to a local session."""
    options = build_parser().parse_args(argv)
    # An explicit day runs as of its midnight. Today runs as of now, so that a later run can record further changes.
    if "as_of" in options and not getattr(options, "days", None):
        options.as_of = run_time(options.as_of)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelflife").setLevel(logging.INFO)
    spark = build_session(f"shelflife {options.command}")
    with temporary_scratch(spark):
        report = options.run(spark, options)
    if report is not None:
        print(json.dumps(_to_serializable(report)))
