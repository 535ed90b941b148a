"""Compact the small files that streaming writes leave in the raw zone's daily partitions."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from shelflife.raw import RawZone
from shelflife.session import run_in_parallel
from shelflife.sources.files import data_file_sizes

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Compaction:
    """Row count and file statistics for one partition. Compaction does not change the row count."""

    rows: int
    files_before: int
    bytes_before: int
    files_after: int


def compact_days(
    spark: SparkSession,
    raw_root: str,
    days: Iterable[date],
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[date, Compaction]:
    """Compact each partition in ``days`` to at most ``ceil(partition size / target_bytes)`` files.

    Each partition keeps its own schema, and those already within the limit are skipped. The old files are replaced
    only after all new files are written, so a failure leaves the partition unchanged. No other job may write to a
    partition while it is being compacted.
    """
    partitions = RawZone(spark, raw_root).products
    days = sorted(set(days))

    def compact_partition(day: date) -> Compaction:
        df = partitions.read_day(day)
        file_sizes = data_file_sizes(spark, partitions.location(day))
        target_file_count = math.ceil(sum(file_sizes) / target_bytes)
        if len(file_sizes) <= target_file_count:
            return Compaction(
                df.count(), len(file_sizes), sum(file_sizes), len(file_sizes)
            )
        rows_written = (
            replace(partitions, only_day=day)
            .replace_days(df.coalesce(target_file_count), also=[day])
            .rows
        )
        return Compaction(
            rows_written,
            len(file_sizes),
            sum(file_sizes),
            len(data_file_sizes(spark, partitions.location(day))),
        )

    report = dict(
        zip(days, run_in_parallel(spark, compact_partition, days), strict=True)
    )
    log.info("compacted %s", report)
    return report
