"""Versioned catalog tables that can be overwritten from their own data and cannot be corrupted by a failed write.

Plain Parquet has no ``MERGE``, and overwriting a folder deletes it before the new rows exist. Each write therefore goes
to a new version folder, and the catalog entry is pointed at it once Spark has written the success marker::

    products/v000001-whole/_SUCCESS
    products/v000002-whole-2026-01-14/_SUCCESS     <- current version; "2026-01-14" is its label
    products/v000003-whole-2026-01-28/             <- failed write; ignored

The folders are the source of truth and the catalog is synced from them, so a new process finds its tables even without
a metastore. A table must have only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, greatest, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from shelflife.operators.counts import observe_counts
from shelflife.sources import catalog, files
from shelflife.sources.id_ranges import IdRanges

_FOLDER_NAME_PATTERN = re.compile(r"v(\d+)-(whole|parts)(?:-([\w.-]+))?")
_CURRENT_FOLDER_PROPERTY = "shelflife.folder"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_BUCKETS_PREFIX = "buckets-"
_PARTITION_COLUMN = "part"
_OPEN_PERIOD = "open"
_MONTH_LENGTH = len("2026-01")


@dataclass(frozen=True, order=True)
class _TableVersion:
    number: int
    scope: str = "whole"
    label: str | None = None

    @classmethod
    def named(cls, name: str) -> _TableVersion:
        number, scope, label = _FOLDER_NAME_PATTERN.fullmatch(name).groups()
        return cls(int(number), scope, label)

    @property
    def name(self) -> str:
        return "-".join(filter(None, [f"v{self.number:06d}", self.scope, self.label]))


class Table:
    """A table that is always overwritten in full. It is created empty on initialization if it does not exist."""

    _partition_column: str | None = None
    _buckets: catalog.BucketSpec | None = None

    def __init__(
        self, spark: SparkSession, name: str, folder: str, schema: StructType
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._own_folders = files.ManagedFolders(spark)
        self._known = self._register()

    @property
    def is_written(self) -> bool:
        """Whether any write has been committed."""
        return self.write_number > 0

    @property
    def is_bucketed(self) -> bool:
        """Whether the table is bucketed, so that :meth:`read_by_name` can be joined on its key without a shuffle."""
        return self._buckets is not None

    @property
    def label(self) -> str | None:
        """The latest write label. It is committed atomically with the data, so it can serve as a checkpoint."""
        return self._completed()[-1].label

    @property
    def write_number(self) -> int:
        """The number of the latest committed version."""
        return self._completed()[-1].number

    def read(self) -> DataFrame:
        """Read the current version. The result stays readable until the second subsequent write."""
        return self.read_by_name()

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        self._catch_up()
        return catalog.scan_table(self.spark, self.name)

    def replace(self, rows: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from it, and return the row count."""
        return self.replace_aligned(self.aligned(rows), label)

    def replace_aligned(self, rows: DataFrame, label: str | None = None) -> int:
        """Like :meth:`replace` but without a shuffle, for input built from this table and :meth:`aligned` rows."""
        return self._write(self._conformed(rows), "whole", label)

    def widen(self, columns: StructType, rows: DataFrame) -> int:
        """Like :meth:`replace`, but also add ``columns`` to the schema. The schema is unchanged if the write fails."""
        original_schema, self.schema = self.schema, StructType([*self.schema, *columns])
        try:
            row_count = self.replace(rows)
        except BaseException:
            self.schema = original_schema
            raise
        catalog.add_columns_if_absent(self.spark, self.name, columns)
        return row_count

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's buckets, if any. Spark skips the shuffle if they already match."""
        return (
            rows.repartition(self._buckets.count, *self._buckets.keys)
            if self._buckets
            else rows
        )

    def expired_folders(self) -> list[str]:
        """Return the folders of failed writes and expired versions.

        Folders created by other processes are left for a retention job to delete. An uncommitted write counts as
        failed only once a later write has been committed, since until then it may still be running.
        """
        *_, previous, current = [_TableVersion(0), *self._completed()]
        return [
            self._path(version)
            for version in self._started()[1:]
            if version < current and version != previous
        ]

    def _conformed(self, rows: DataFrame) -> DataFrame:
        # ``DataFrame.to`` would silently fill a missing column with nulls.
        if missing := set(self.schema.names) - set(rows.columns):
            raise ValueError(
                f"the rows for {self.name} lack the columns {sorted(missing)}"
            )
        return rows.to(self.schema)

    def _path(self, version: _TableVersion) -> str:
        return f"{self.folder}/{version.name}"

    def _find(self, pattern: str) -> list[_TableVersion]:
        names = (
            path.split("/")[0]
            for path in files.glob_paths(self.spark, self.folder, pattern)
        )
        return sorted(
            {
                _TableVersion(0),
                *(
                    _TableVersion.named(name)
                    for name in names
                    if _FOLDER_NAME_PATTERN.fullmatch(name)
                ),
            }
        )

    def _started(self) -> list[_TableVersion]:
        return self._find("v*")

    def _completed(self) -> list[_TableVersion]:
        return self._find("v*/_SUCCESS")

    def _write(
        self,
        rows: DataFrame,
        scope: str,
        label: str | None,
        subfolders: Iterable[str] = (),
    ) -> int:
        previous_versions = self._catch_up()
        version = _TableVersion(
            self._started()[-1].number + 1, scope, label or previous_versions[-1].label
        )
        if not _FOLDER_NAME_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"a label may hold only letters, digits, dots and dashes: {label!r}"
            )
        self._own_folders.create(self._path(version))
        for name in subfolders:
            files.make_folder(self.spark, f"{self._path(version)}/{name}")
        observed_df, observation = observe_counts(rows)
        self._save(observed_df, self._path(version))
        self._publish([*previous_versions, version], previous_versions)
        self._known = version
        self._own_folders.remove_own(self.expired_folders())
        return observation.get["rows"]

    def _save(self, rows: DataFrame, folder: str) -> None:
        if not self._buckets:
            rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                folder, mode="append", partitionBy=self._partition_column
            )
            return
        # Bucketed writes must go through the catalog. Use a temporary external table, whose files survive the drop.
        temp_table = f"{self.name}_{uuid.uuid4().hex}"
        self._create(temp_table, folder)
        try:
            rows.write.insertInto(catalog.quote_qualified_name(temp_table))
        finally:
            catalog.drop_table(self.spark, temp_table)

    def _create(self, name: str, folder: str) -> None:
        partition_fields = (
            [StructField(self._partition_column, StringType())]
            if self._partition_column
            else []
        )
        catalog.create_table_if_absent(
            self.spark,
            name,
            StructType([*self.schema, *partition_fields]),
            location=folder,
            partition_by=self._partition_column,
            buckets=self._buckets,
            options=_SUCCESS_MARKER_OPTIONS,
            properties={_CURRENT_FOLDER_PROPERTY: folder},
        )

    def _catch_up(self) -> list[_TableVersion]:
        """Sync the catalog with any new commits from other processes, and return the committed versions."""
        versions = self._completed()
        if versions[-1] != self._known:
            self._known = self._register()
            self.spark.catalog.refreshTable(catalog.quote_qualified_name(self.name))
        return versions

    def _register(self) -> _TableVersion:
        """Point the catalog at the latest committed version, and return that version."""
        versions = self._completed()
        if self.spark.catalog.tableExists(catalog.quote_qualified_name(self.name)):
            property_df = self.spark.sql(
                f"SHOW TBLPROPERTIES {catalog.quote_qualified_name(self.name)} ('{_CURRENT_FOLDER_PROPERTY}')"
            )
            published_path = property_df.first()["value"]
            if not published_path.startswith(f"{self.folder}/"):
                raise ValueError(
                    f"the catalog already has a table {self.name} that is not stored in {self.folder}"
                )
        else:
            published_path = self._path(versions[0])
            files.make_folder(self.spark, published_path)
            self._create(self.name, published_path)
        if published_path != self._path(versions[-1]):
            self._publish(versions, None)
        return versions[-1]

    def _publish(
        self,
        versions: list[_TableVersion],
        published_versions: list[_TableVersion] | None,
    ) -> None:
        self._repoint(versions, published_versions)
        self._alter(
            f"SET TBLPROPERTIES ('{_CURRENT_FOLDER_PROPERTY}' = {catalog.quote_string_literal(self._path(versions[-1]))})"
        )

    def _repoint(
        self,
        versions: list[_TableVersion],
        published_versions: list[_TableVersion] | None,
    ) -> None:
        self._alter(
            f"SET LOCATION {catalog.quote_string_literal(self._path(versions[-1]))}"
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {catalog.quote_qualified_name(self.name)} {clause}"
        )


class KeyedTable(Table):
    """A table with one row per key, which can be bucketed on that key so that merges and joins do not shuffle it."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = 0,
    ) -> None:
        self._buckets = _resolve_bucket_spec(spark, folder, buckets, keys)
        super().__init__(spark, name, folder, schema)

    @staticmethod
    def is_stored_in(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a keyed table, as opposed to a partitioned table or no table."""
        return any(
            files.glob_paths(spark, folder, pattern)
            for pattern in (f"{_BUCKETS_PREFIX}*", "v*/*.parquet")
        )


@dataclass(frozen=True)
class PartitionFilter:
    """Selects partitions by a period predicate and, optionally, by ID ``ranges`` within each period."""

    has_period: Callable[[str], bool] = lambda period: True
    ranges: IdRanges | None = None


class PartitionedTable(Table):
    """A table that supports partition-level overwrites. Unchanged partitions stay in earlier version folders.

    A partition holds one ``period``, or one ID range of a period if it was written by ID range. The catalog exposes it
    as an extra column, ``part``. Files are sorted by ``sort_key`` to enable data skipping on lookups.
    """

    _partition_column = _PARTITION_COLUMN

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        period: Column | None = None,
        sort_key: Sequence[str] = (),
    ) -> None:
        self.period = lit("all") if period is None else period.cast("string")
        self._sort_key = sort_key
        super().__init__(spark, name, folder, schema)

    def read(self) -> DataFrame:
        return self.read_parts(PartitionFilter())

    def read_parts(self, partition_filter: PartitionFilter) -> DataFrame:
        """Read the matching partitions by path, since the catalog would resolve them lazily at execution time."""
        folders = list(self._chosen(partition_filter).values())
        df = self.spark.read.schema(self.schema).parquet(
            *map(files.glob_escape, folders or [self._path(_TableVersion(0))])
        )
        return df if folders else df.limit(0)

    def replace_aligned(self, rows: DataFrame, label: str | None = None) -> int:
        return self._write(self._partitioned(rows, self.period), "whole", label)

    def replace_parts(
        self,
        partition_filter: PartitionFilter,
        rows: DataFrame,
        label: str | None = None,
    ) -> int:
        """Overwrite the matching partitions with ``rows``, all of which must fall within ``partition_filter``."""
        rows = rows if partition_filter.ranges else self.aligned(rows)
        return self._write_over(
            partition_filter,
            self._partitioned(rows, self.period, partition_filter.ranges),
            label,
        )

    def relabel(self, label: str) -> None:
        """Update the table's label without rewriting any data."""
        no_partitions = PartitionFilter(lambda period: False)
        self.replace_parts(no_partitions, self.read_parts(no_partitions), label)

    def covering(self, partition_filter: PartitionFilter) -> PartitionFilter:
        """Expand the filter to all ID ranges if its periods contain data not yet partitioned by the same scheme."""
        if partition_filter.ranges:
            all_ranges = partition_filter.ranges.all()
            for value, path in self._chosen(
                PartitionFilter(partition_filter.has_period)
            ).items():
                if value.partition(".")[
                    2
                ] not in all_ranges.chosen and files.glob_paths(
                    self.spark, path, "*.parquet"
                ):
                    return PartitionFilter(partition_filter.has_period, all_ranges)
        return partition_filter

    def expired_folders(self) -> list[str]:
        versions = self._completed()
        in_use = {
            *self._locations(versions).values(),
            *self._locations(versions[:-1] or versions).values(),
        }
        retained_folders = {
            self._path(_latest_full_write(versions)),
            *(path.rsplit("/", 1)[0] for path in in_use),
        }
        candidates = (
            path
            for version, _, path in self._stored_partitions()
            if self._path(version) in retained_folders
        )
        return sorted(
            (set(super().expired_folders()) - retained_folders)
            | (set(candidates) - in_use)
        )

    def _write_over(
        self,
        partition_filter: PartitionFilter,
        partitioned_df: DataFrame,
        label: str | None,
    ) -> int:
        # A partition left with no rows gets an empty folder, which acts as a tombstone for its previous version.
        replaced_folders = [
            f"{_PARTITION_COLUMN}={value}" for value in self._chosen(partition_filter)
        ]
        return self._write(partitioned_df, "parts", label, replaced_folders)

    def _partitioned(
        self, rows: DataFrame, period: Column, ranges: IdRanges | None = None
    ) -> DataFrame:
        if ranges is None:
            df = self._conformed(rows).withColumn(_PARTITION_COLUMN, period)
        else:
            value = concat_ws(".", period, ranges.name())
            df = (
                self._conformed(rows)
                .withColumn(_PARTITION_COLUMN, value)
                .hint("rebalance", _PARTITION_COLUMN)
            )
        return df.sortWithinPartitions(_PARTITION_COLUMN, *self._sort_key)

    def _chosen(self, partition_filter: PartitionFilter) -> dict[str, str]:
        """Map the value of each stored partition that matches ``partition_filter`` to its folder."""
        ranges = self.covering(partition_filter).ranges
        selected = {}
        for value, path in sorted(self._locations(self._completed()).items()):
            period, _, id_range = value.partition(".")
            if partition_filter.has_period(period) and (
                ranges is None or ranges == ranges.all() or id_range in ranges.chosen
            ):
                selected[value] = path
        return selected

    def _stored_partitions(self) -> list[tuple[_TableVersion, str, str]]:
        """Return ``(version, partition value, path)`` for every partition folder, oldest first."""
        split_paths = (
            path.split("/")
            for path in files.glob_paths(
                self.spark, self.folder, f"v*/{_PARTITION_COLUMN}=*"
            )
        )
        return sorted(
            (
                _TableVersion.named(version),
                _parse_partition_value(partition),
                f"{self.folder}/{version}/{partition}",
            )
            for version, partition in split_paths
        )

    def _locations(self, versions: list[_TableVersion]) -> dict[str, str]:
        """Map each partition value to its latest folder, starting from the last full overwrite."""
        active_versions = set(versions[versions.index(_latest_full_write(versions)) :])
        return {
            value: path
            for version, value, path in self._stored_partitions()
            if version in active_versions
        }

    def _repoint(
        self,
        versions: list[_TableVersion],
        published_versions: list[_TableVersion] | None,
    ) -> None:
        if published_versions is None:
            catalog_partitions = self.spark.sql(
                f"SHOW PARTITIONS {catalog.quote_qualified_name(self.name)}"
            ).collect()
            old_paths = {
                _parse_partition_value(row[0]): None for row in catalog_partitions
            }
        else:
            old_paths = self._locations(published_versions)
        new_paths = self._locations(versions)

        def format_spec(value: str) -> str:
            return f"PARTITION ({_PARTITION_COLUMN} = {catalog.quote_string_literal(value)})"

        if added := new_paths.keys() - old_paths.keys():
            self._alter(
                "ADD "
                + " ".join(
                    f"{format_spec(value)} LOCATION {catalog.quote_string_literal(new_paths[value])}"
                    for value in added
                )
            )
        for value in new_paths.keys() & old_paths.keys():
            if new_paths[value] != old_paths[value]:
                self._alter(
                    f"{format_spec(value)} SET LOCATION {catalog.quote_string_literal(new_paths[value])}"
                )
        if dropped := old_paths.keys() - new_paths.keys():
            self._alter("DROP " + ", ".join(map(format_spec, dropped)))


class HistoryTable(PartitionedTable):
    """An SCD Type 2 table, partitioned by the month in which records were closed, with open records in ``open``.

    A change can affect only records that had not ended before it, so a snapshot or late-arriving row rewrites only the
    recent partitions. Write cost scales with the size of the product catalogue, not the length of the history. An
    invalid record that ends before it starts is treated as closed at its start. A new table can be bucketed by product.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        buckets: int = 0,
    ) -> None:
        month = (
            greatest("valid_from", "valid_to")
            .cast("date")
            .cast("string")
            .substr(1, _MONTH_LENGTH)
        )
        period = when(col("valid_to").isNull(), _OPEN_PERIOD).otherwise(month)
        sort_key = ("product_id", "valid_from")
        self._buckets = _resolve_bucket_spec(
            spark, folder, buckets, sort_key[:1], sort_key
        )
        super().__init__(spark, name, folder, schema, period, sort_key)

    @staticmethod
    def recent(since: date, ranges: IdRanges | None = None) -> PartitionFilter:
        """Return a filter for open records and records closed in or after the month of ``since``."""
        return PartitionFilter(partial(_is_recent, since=since), ranges)

    def read_open(self) -> DataFrame:
        return self.read_parts(PartitionFilter(_is_open))

    def read_open_by_name(self) -> DataFrame:
        """Read open records through the catalog to preserve bucketing. Consume the result before the next write."""
        return (
            self.read_by_name()
            .where(col(_PARTITION_COLUMN).startswith(_OPEN_PERIOD))
            .drop(_PARTITION_COLUMN)
        )

    def replace_open(self, rows: DataFrame, label: str | None = None) -> int:
        """Overwrite the open records with bucket-aligned ``rows``. Closed rows go to a new partition of their month."""
        closed_partition = concat(self.period, lit(f".after{self.write_number}"))
        period = when(col("valid_to").isNull(), _OPEN_PERIOD).otherwise(
            closed_partition
        )
        return self._write_over(
            PartitionFilter(_is_open), self._partitioned(rows, period), label
        )

    def read_recent(self, since: date) -> DataFrame:
        return self.read_parts(self.recent(since))

    def replace_recent(
        self, since: date, rows: DataFrame, label: str | None = None
    ) -> int:
        """Overwrite the :meth:`recent` partitions with ``rows``. No row may end before the month of ``since``."""
        return self.replace_parts(self.recent(since), rows, label)

    def unchanged_before(self, write_number: int) -> date | None:
        """Return a cutoff date such that records closed before it are unchanged since ``write_number``, or ``None``."""
        if _latest_full_write(self._completed()).number > write_number:
            return None
        rewritten = (
            value
            for version, value, _ in self._stored_partitions()
            if version.number > write_number
        )
        periods = {value.partition(".")[0] for value in rewritten}
        return min(
            (date.fromisoformat(f"{month}-01") for month in periods - {_OPEN_PERIOD}),
            default=date.max,
        )


def _resolve_bucket_spec(
    spark: SparkSession,
    folder: str,
    num_buckets: int,
    keys: Sequence[str],
    sort_key: Sequence[str] = (),
) -> catalog.BucketSpec | None:
    """Return the bucket spec of the table in ``folder``, or ``None`` if it is not bucketed.

    ``num_buckets`` applies only to a new table. It is then persisted alongside the data, because reading the files
    with a different bucket count would silently produce incorrect join results.
    """
    if num_buckets and not files.glob_paths(spark, folder, "*"):
        files.make_folder(spark, f"{folder}/{_BUCKETS_PREFIX}{num_buckets}")
    if markers := files.glob_paths(spark, folder, f"{_BUCKETS_PREFIX}*"):
        return catalog.BucketSpec(
            int(markers[0].removeprefix(_BUCKETS_PREFIX)), tuple(keys), tuple(sort_key)
        )
    return None


def _is_open(period: str) -> bool:
    return period == _OPEN_PERIOD


def _is_recent(period: str, since: date) -> bool:
    return _is_open(period) or period >= since.isoformat()[:_MONTH_LENGTH]


def _latest_full_write(versions: list[_TableVersion]) -> _TableVersion:
    return max(version for version in versions if version.scope == "whole")


def _parse_partition_value(partition: str) -> str:
    return unquote(partition.removeprefix(f"{_PARTITION_COLUMN}="))
