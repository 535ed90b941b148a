"""Sources of daily dumps: the warehouse's raw zone or a single-table archive."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelflife import feed
from shelflife.operators.calendar import collect_distinct_dates, is_in_dates
from shelflife.sources.day_folders import DayPartitions


class DumpSource(Protocol):
    """A source of feed rows that can be read by day."""

    def days(self) -> list[date]:
        """Return the available dump dates in ascending order."""

    def dumps(self, days: Iterable[date]) -> DataFrame:
        """Return the feed rows for ``days``, a subset of the available dates."""


@dataclass(frozen=True)
class RawZone:
    """The landing zone for raw data. Does not require a catalog."""

    spark: SparkSession
    root: str
    adopted: tuple[feed.PromotedField, ...] = ()

    @property
    def products(self) -> DayPartitions:
        """Flattened products, with one row per object returned by the API."""
        return DayPartitions(
            self.spark, f"{self.root}/products", feed.FREE_TEXT_COLUMNS
        )

    @property
    def responses(self) -> DayPartitions:
        """All fetched API responses, unmodified."""
        return DayPartitions(self.spark, f"{self.root}/responses")

    @property
    def rejected_responses(self) -> DayPartitions:
        """Responses that could not be ingested, each with its ``outcome``."""
        return DayPartitions(self.spark, f"{self.root}/rejected_responses")

    def days(self) -> list[date]:
        return self.products.days()

    def dumps(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the products for ``days`` (default: all), cast to the declared feed types. Each partition must exist."""
        conform = partial(feed.declared, adopted=self.adopted)
        return self.products.read_days(
            self.products.days() if days is None else days, conform
        )

    def stream_dumps(self) -> DataFrame:
        """Stream existing and new product files written with the declared schema as feed rows."""
        # Missing files are safe to ignore: they were compacted or reingested, so their rows arrive in a new file.
        reader = self.spark.readStream.schema(feed.RAW_FEED_SCHEMA).option(
            "ignoreMissingFiles", "true"
        )
        return feed.with_feed_column_names(reader.parquet(self.products.path))


@dataclass
class Archive:
    """A static table of feed rows, read in place without being ingested into the raw zone."""

    rows: DataFrame

    def days(self) -> list[date]:
        return self._days

    def dumps(self, days: Iterable[date]) -> DataFrame:
        return self.rows.where(is_in_dates("dt", days))

    @cached_property
    def _days(self) -> list[date]:
        return collect_distinct_dates(self.rows)
