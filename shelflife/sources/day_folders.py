"""A Parquet dataset partitioned by day as ``<path>/dt=<day>``, where each partition can have its own schema."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import DateType, StructField, StructType

from shelflife.functions.clock import run_date
from shelflife.functions.keys import quoted
from shelflife.operators.counts import observe_counts
from shelflife.sources import files

_APPEND = "append"


class MissingDayError(FileNotFoundError):
    """Raised when a requested day partition does not exist."""


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written, and the output path for each day that received rows."""

    rows: int
    locations: dict[date, str]


@dataclass(frozen=True)
class DayPartitions:
    """Reads and writes the day partitions under ``path``, which need not exist yet.

    ``unrepeated`` lists high-cardinality columns, for which Parquet dictionary encoding is disabled to save time.
    ``rows_per_file`` caps the number of rows in each output file. Setting ``only_day`` declares that all written rows
    belong to that day, which lets each task skip sorting by day and avoids spilling.
    """

    spark: SparkSession
    path: str
    unrepeated: tuple[str, ...] = ()
    rows_per_file: int | None = None
    only_day: date | None = None

    def location(self, day: date) -> str:
        return f"{self.path}/dt={day.isoformat()}"

    def days(self) -> list[date]:
        """Return the dates of the existing partitions in ascending order."""
        names = files.glob_paths(self.spark, self.path, "dt=????-??-??")
        return [date.fromisoformat(name.removeprefix("dt=")) for name in names]

    def replace_days(self, df: DataFrame, also: Iterable[date] = ()) -> WriteResult:
        """Overwrite each ``dt`` partition in ``df`` once all rows are written, leaving other partitions unchanged.

        Existing partitions listed in ``also`` are emptied if ``df`` has no rows for them.
        """
        result = self._write(df, ["dt"])
        if empty_days := set(also) - result.locations.keys():
            for day in empty_days & set(self.days()):
                self.replace_with_nothing(day, like=df)
        return result

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df`` to a new subfolder of each day partition, and report those subfolders as the locations.

        Spark's append mode shares its staging folder between jobs, so it would commit files left by a killed job.
        """
        name = f"a{uuid.uuid4().hex}"
        result = self._write(df.withColumn(_APPEND, lit(name)), ["dt", _APPEND])
        return WriteResult(
            result.rows,
            {day: f"{path}/{_APPEND}={name}" for day, path in result.locations.items()},
        )

    def add_files_once(self, df: DataFrame, staging_folder: str) -> None:
        """Append ``df`` as files directly in the day partitions. Idempotent for a given ``staging_folder``.

        Files are staged and then moved into place, so a retry only moves the remaining files.
        """
        if not files.glob_paths(self.spark, staging_folder, "*/_SUCCESS"):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{staging_folder}/{uuid.uuid4().hex}", partitionBy="dt")
        staged_path = f"{staging_folder}/{files.glob_paths(self.spark, staging_folder, '*/_SUCCESS')[0].split('/')[0]}"
        for name in files.glob_paths(self.spark, staged_path, "dt=*/*.parquet"):
            files.move_file(self.spark, f"{staged_path}/{name}", f"{self.path}/{name}")

    def replace_with_nothing(self, day: date, like: DataFrame) -> None:
        """Overwrite ``day`` with an empty partition that has the schema of ``like``."""
        like.drop("dt").limit(0).write.parquet(self.location(day), mode="overwrite")

    def read_day(self, day: date) -> DataFrame:
        """Read a single day partition without opening any others."""
        return self.read_days([day])

    def read_days(
        self,
        days: Iterable[date],
        conform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the partitions for ``days``, all of which must exist.

        Partitions with the same schema share one scan. ``conform`` is applied to each scan before the union; use it
        to cast columns affected by schema drift.
        """
        days = sorted(set(days))
        if not days:
            raise ValueError("no day to read")
        if missing := sorted(set(days) - set(self.days())):
            raise MissingDayError(
                f"{self.path} has no folder for {', '.join(map(str, missing))}"
            )
        days_by_schema = defaultdict(list)
        for day in days:
            days_by_schema[
                files.read_parquet_schema(self.spark, self.location(day))
            ].append(day)
        scans = [
            self._scan(map(self.location, group), self._schema_of(group[0]))
            for group in days_by_schema.values()
        ]
        conformed = map(conform, scans) if conform else scans
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            conformed,
        )

    def read_as(
        self, schema: StructType, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the existing partitions, optionally limited to ``days``. They must all share ``schema``."""
        existing_days = (
            self.days() if days is None else sorted(set(days) & set(self.days()))
        )
        return self.read_landing(
            schema, WriteResult(0, {day: self.location(day) for day in existing_days})
        )

    def read_landing(self, schema: StructType, write_result: WriteResult) -> DataFrame:
        """Read only the rows stored by the given write."""
        if not write_result.locations:
            return self.spark.createDataFrame([], schema).limit(0)
        return self._scan(write_result.locations.values(), schema).select(
            *map(quoted, schema.names)
        )

    def _schema_of(self, day: date) -> StructType:
        return self.spark.read.parquet(files.glob_escape(self.location(day))).schema

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(_with_dt_field(schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(files.glob_escape, folders))

    def _write(self, df: DataFrame, partition_columns: list[str]) -> WriteResult:
        observed_df, observation = observe_counts(
            df, days=collect_set("dt").cast("array<string>")
        )
        if self.only_day:
            # Set dt to a literal, since the observation hides from the optimizer that the column is constant.
            observed_df = observed_df.withColumn("dt", run_date(self.only_day))
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False for name in self.unrepeated
        }
        writer = observed_df.write.options(
            partitionOverwriteMode="dynamic", **encoding_options
        )
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_columns)
        days = sorted(map(date.fromisoformat, observation.get["days"]))
        return WriteResult(
            observation.get["rows"], {day: self.location(day) for day in days}
        )


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by ``dt`` so that each day's file count depends on its size rather than on the number of tasks."""
    return df.hint("rebalance", "dt")


def _with_dt_field(schema: StructType) -> StructType:
    return StructType(
        [
            *(field for field in schema if field.name != "dt"),
            StructField("dt", DateType()),
        ]
    )
