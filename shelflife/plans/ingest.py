"""Job 1: flatten API responses into raw files partitioned by day."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, xxhash64

from shelflife import feed, schemas
from shelflife.functions.clock import format_iso_timestamp, run_date, run_timestamp
from shelflife.operators import responses as answers
from shelflife.operators.calendar import collect_distinct_dates, is_in_dates
from shelflife.operators.counts import observe_counts
from shelflife.operators.dedup import deduplicate_by_key
from shelflife.operators.flatten import flatten
from shelflife.raw import RawZone
from shelflife.session import run_in_parallel, temporary_scratch
from shelflife.sources import http
from shelflife.sources.day_folders import WriteResult, repartition_by_day

log = logging.getLogger(__name__)

# A page can be fetched several times for one day; the latest valid response is used.
PAGE_KEY = ("url", "dt")
ATTEMPT_ORDER = ("fetched_at", "response_id")
# For up to a week of data, writing one file per task and day is cheaper than shuffling by day.
_FEW_DAYS_THRESHOLD = 7


@dataclass(frozen=True)
class IngestReport:
    """The number of rows written, each day's partition path, and failed response counts by outcome."""

    rows: int
    locations: dict[date, str]
    failed_responses: dict[str, int]


class UnusableResponsesError(RuntimeError):
    """Raised when a strict ingest writes no products because the latest attempt failed for some ``pages``."""

    def __init__(self, pages: int, example: str) -> None:
        super().__init__(f"{pages} pages have no usable answer, such as {example}")
        self.pages = pages


def fetch_day(
    urls_df: DataFrame,
    raw_root: str,
    day: date,
    earlier_tries: bool = True,
    **fetch_options,
) -> DataFrame:
    """Fetch each ``url`` once, append to the day's response log, and return that log or only the new responses."""
    spark = urls_df.sparkSession
    response_log = RawZone(spark, raw_root).responses
    fetched_df = http.fetch(urls_df.select("url"), **fetch_options)
    responses_df = fetched_df.withColumns(
        {"dt": run_date(day), "response_id": xxhash64("url", "fetched_at")}
    )
    write_result = response_log.append(responses_df.select(*schemas.RESPONSE.names))
    return (
        response_log.read_as(schemas.RESPONSE, [day])
        if earlier_tries
        else response_log.read_landing(schemas.RESPONSE, write_result)
    )


def ingest(
    responses: DataFrame,
    raw_root: str,
    days: Iterable[date],
    as_of: datetime | None = None,
    strict: bool = False,
) -> IngestReport:
    """Write the products in ``responses`` for ``days`` to ``<raw_root>/products/dt=<day>``.

    A rerun overwrites only those partitions. Failed responses are quarantined in ``rejected_responses`` and counted
    in the report. With ``strict``, no products are written if any page's latest attempt failed. A malformed field
    does not affect the rest of its record.
    """
    zone, days = RawZone(responses.sparkSession, raw_root), sorted(set(days))
    with temporary_scratch(zone.spark):
        parsed_df = validate_responses(
            responses, zone, days, answers.records(schemas.PAYLOAD), strict
        )

        def write_products() -> WriteResult:
            pages_df = answers.latest_usable(parsed_df, PAGE_KEY, ATTEMPT_ORDER)
            records_df = answers.explode_records(
                pages_df, col("content"), keep=["dt"]
            ).drop("element_no")
            products_df = flatten(records_df).withColumn(
                "ingested_at", format_iso_timestamp(run_timestamp(as_of))
            )
            result = zone.products.replace_days(
                repartition_by_day(products_df)
                if len(days) > _FEW_DAYS_THRESHOLD
                else products_df
            )
            create_empty_partitions(
                parsed_df,
                zone,
                sorted(set(days) - result.locations.keys()),
                like=products_df,
            )
            return result

        write_tasks = [
            partial(set_aside_failures, parsed_df, zone, days),
            write_products,
        ]
        failure_counts, write_result = run_in_parallel(
            zone.spark, operator.call, write_tasks
        )
    report = IngestReport(
        write_result.rows,
        {day: zone.products.location(day) for day in days},
        failure_counts,
    )
    log.info("landed %d rows in %s", report.rows, ", ".join(report.locations.values()))
    return report


def validate_responses(
    responses: DataFrame, zone: RawZone, days: list[date], content: Column, strict: bool
) -> DataFrame:
    """Parse and materialize the responses for ``days``.

    With ``strict``, quarantine the failures and raise if any page's latest attempt failed.
    """
    parsed_df = answers.parsed_once(responses.where(is_in_dates("dt", days)), content)
    if strict:
        failed_df = deduplicate_by_key(parsed_df, PAGE_KEY, ATTEMPT_ORDER).where(
            col("outcome") != "ok"
        )
        error_message = format_string(
            "%s from %.200s (status %s)", "outcome", "url", "http_status"
        )
        failed_page_count, example = failed_df.agg(
            count("*"), F.min(error_message)
        ).first()
        if failed_page_count:
            set_aside_failures(parsed_df, zone, days)
            raise UnusableResponsesError(failed_page_count, example)
    return parsed_df


def import_dumps(dumps_df: DataFrame, raw_root: str) -> WriteResult:
    """Write already flattened dumps, such as an archive, to the raw zone, overwriting the partitions they cover."""
    return RawZone(dumps_df.sparkSession, raw_root).products.replace_days(
        repartition_by_day(feed.with_raw_column_names(dumps_df))
    )


def reingest_late_days(dumps_df: DataFrame, raw_root: str) -> WriteResult:
    """Fully reingest only the days in ``dumps_df`` that contain late-arriving rows."""
    late_days = collect_distinct_dates(dumps_df.where(feed.is_late()))
    return import_dumps(dumps_df.where(is_in_dates("dt", late_days)), raw_root)


def set_aside_failures(
    judged: DataFrame, zone: RawZone, days: list[date]
) -> dict[str, int]:
    """Quarantine the failed responses for ``days`` and return their counts by outcome."""
    count_exprs = {
        outcome: count_if(col("outcome") == outcome) for outcome in answers.FAILURES
    }
    rejected_df, observation = observe_counts(answers.failures(judged), **count_exprs)
    zone.rejected_responses.replace_days(rejected_df, also=days)
    failure_counts = {
        outcome: observation.get.get(outcome, 0) for outcome in answers.FAILURES
    }
    if any(failure_counts.values()):
        log.warning(
            "unusable responses are in %s: %s",
            zone.rejected_responses.path,
            failure_counts,
        )
    return failure_counts


def create_empty_partitions(
    judged: DataFrame, zone: RawZone, days: list[date], like: DataFrame
) -> None:
    """Write empty partitions for ``days``, which had no products.

    An existing partition is overwritten only if its day had a valid response, so an outage cannot erase earlier data.
    """
    if not days:
        return
    successful_days = collect_distinct_dates(
        judged.where(is_in_dates("dt", days) & (col("outcome") == "ok"))
    )
    existing_days = zone.products.days()
    for day in days:
        if day in successful_days or day not in existing_days:
            zone.products.replace_with_nothing(day, like)
