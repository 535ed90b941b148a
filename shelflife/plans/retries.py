"""Retry a day's ingest until a single attempt fetches every page successfully."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_if, lit
from pyspark.sql.types import StructType

from shelflife import schemas
from shelflife.plans.ingest import UnusableResponsesError, fetch_day, ingest
from shelflife.raw import RawZone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestAttempt:
    """Metrics for one ingest attempt: pages requested, skipped and failed, and the day's resulting row count."""

    dt: date
    try_no: int
    pages: int
    retired_pages: int
    failed_pages: int
    landed: bool
    stored_rows: int


def ingest_with_retries(
    urls_per_attempt: Iterable[DataFrame],
    raw_root: str,
    day: date,
    as_of: datetime | None = None,
    pause_seconds: float = 0,
    **fetch_options,
) -> list[IngestAttempt]:
    """Run a strict ingest of ``day`` for each of ``urls_per_attempt`` until one succeeds, and return the attempts made.

    Each DataFrame has a ``url`` column and an optional ``retired`` flag for known dead URLs to skip. Attempts are
    independent: each uses only its own responses and leaves the day's partition unchanged if any of them failed.
    """
    attempts = []
    for attempt_no, urls_df in enumerate(urls_per_attempt, start=1):
        if attempts:
            time.sleep(pause_seconds)
        is_retired = (
            coalesce("retired", lit(False))
            if "retired" in urls_df.columns
            else lit(False)
        )
        page_count, retired_count = urls_df.agg(
            count_if(~is_retired), count_if(is_retired)
        ).first()
        responses_df = fetch_day(
            urls_df.where(~is_retired),
            raw_root,
            day,
            earlier_tries=False,
            **fetch_options,
        )
        try:
            failed_count, stored_rows = (
                0,
                ingest(responses_df, raw_root, [day], as_of, strict=True).rows,
            )
        except UnusableResponsesError as error:
            log.warning("try %d at %s has landed nothing: %s", attempt_no, day, error)
            failed_count, stored_rows = error.pages, _count_stored_rows(
                RawZone(urls_df.sparkSession, raw_root), day
            )
        attempts.append(
            IngestAttempt(
                day,
                attempt_no,
                page_count,
                retired_count,
                failed_count,
                not failed_count,
                stored_rows,
            )
        )
        if not failed_count:
            break
    return attempts


def _count_stored_rows(zone: RawZone, day: date) -> int:
    return zone.products.read_as(StructType([schemas.FEED["dt"]]), [day]).count()
