"""Storage locations and catalog names for each layer of the product warehouse."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflife import schemas
from shelflife.feed import FREE_TEXT_COLUMNS, PromotedField, with_promoted_fields
from shelflife.operators.skew import spread
from shelflife.raw import RawZone
from shelflife.session import new_scratch_path
from shelflife.sources import catalog, files
from shelflife.sources.day_folders import DayPartitions
from shelflife.sources.tables import HistoryTable, KeyedTable, PartitionedTable, Table

AnyTable = TypeVar("AnyTable", bound=Table)

STAGING_BUCKETS_SETTING = "spark.shelflife.stagingBuckets"


class Warehouse:
    """Provides access to the tables under ``root``. Each is created on first use in the ``<name>_<layer>`` namespace."""

    def __init__(self, spark: SparkSession, root: str, name: str = "shop") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.name = name
        self.raw = RawZone(spark, f"{self.root}/raw", self._read_adopted())
        self._tables: dict[tuple[str, str], Table] = {}
        self._default_buckets = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    @property
    def adopted(self) -> tuple[PromotedField, ...]:
        """The payload fields that have been promoted to staging columns."""
        return self.raw.adopted

    def record_adopted(self, fields: Sequence[PromotedField]) -> None:
        """Persist ``fields`` as promoted fields so that all subsequent loads, in any process, populate them."""
        path = f"{self.root}/ops/adopted_fields/{len(self.adopted):06d}.json"
        files.write_new_file(
            self.spark, path, json.dumps([asdict(field) for field in fields]).encode()
        )
        self.raw = RawZone(self.spark, self.raw.root, self._read_adopted())

    def prepare_for_daily_loads(self) -> None:
        """Enable bucketing by product for new staging and history tables, with one bucket per shuffle partition.

        Each daily load joins the dump to staging and staging to history. With bucketing, only the dump is shuffled.
        """
        self._default_buckets = spread(self.spark)

    @property
    def staging(self) -> Table:
        """The latest state of every product ever seen. Retains the bucketing or partitioning it was created with."""
        folder = f"{self.root}/stg/products"
        keys = schemas.PRODUCT.keys
        if table := self._tables.get(("stg", "products")):
            return table
        num_buckets = self._buckets_if_new()
        schema = with_promoted_fields(schemas.STAGING, self.adopted)
        is_new = not files.glob_paths(self.spark, folder, "*")
        if num_buckets and is_new or KeyedTable.is_stored_in(self.spark, folder):
            return self._open(
                KeyedTable, "stg", "products", schema, keys=keys, buckets=num_buckets
            )
        return self._open(PartitionedTable, "stg", "products", schema)

    @property
    def history(self) -> HistoryTable:
        """The SCD Type 2 table containing every version of each product."""
        return self._open(
            HistoryTable,
            "mart",
            "product_history",
            schemas.HISTORY,
            buckets=self._buckets_if_new(),
        )

    @property
    def daily_prices(self) -> Table:
        """Price and rating aggregates per category, as of each daily run."""
        return self.table("mart", "daily_prices", schemas.DAILY_PRICES)

    @property
    def id_sketches(self) -> Table:
        """Sketches of the product ids per dump and category, mergeable across any set of days."""
        return self.table("mart", "id_sketches", schemas.ID_SKETCH)

    @property
    def ledger(self) -> Table:
        """Row counts for each completed day of a backlog load."""
        return self.table("ops", "load_ledger", schemas.LEDGER)

    def set_aside(self, name: str) -> DayPartitions:
        """Return a date-partitioned quarantine dataset for rows rejected by a load."""
        return DayPartitions(self.spark, f"{self.root}/quarantine/{name}")

    def streamed(self, name: str) -> DayPartitions:
        """Return a date-partitioned dataset for a stream's input or output rows."""
        return DayPartitions(
            self.spark, f"{self.root}/streamed/{name}", FREE_TEXT_COLUMNS
        )

    def table(self, layer: str, name: str, schema: StructType) -> Table:
        return self._open(Table, layer, name, schema)

    def history_table(self, layer: str, name: str, schema: StructType) -> HistoryTable:
        return self._open(HistoryTable, layer, name, schema)

    def stream_state(
        self, name: str, schema: StructType, period: Column | None = None
    ) -> PartitionedTable:
        """Return a table that persists a stream's state between micro-batches."""
        return self._open(
            PartitionedTable, "state", name, schema.toNullable(), period=period
        )

    def materialize(self, layer: str, name: str, df: DataFrame) -> Table:
        """Overwrite a table with ``df``, using the DataFrame's schema if the table is new."""
        table = self.table(layer, name, df.schema.toNullable())
        table.replace(df)
        return table

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer, creating it if it does not exist."""
        namespace = f"{self.name}_{layer}"
        catalog.create_namespace_if_absent(
            self.spark, namespace, f"{self.root}/{layer}"
        )
        return namespace

    def _buckets_if_new(self) -> int:
        return int(
            self.spark.conf.get(STAGING_BUCKETS_SETTING, str(self._default_buckets))
        )

    def _read_adopted(self) -> tuple[PromotedField, ...]:
        folder = f"{self.root}/ops/adopted_fields"
        paths = (
            f"{folder}/{name}"
            for name in files.glob_paths(self.spark, folder, "*.json")
        )
        records = (
            json.loads(files.read_small_file(self.spark, path)) for path in paths
        )
        return tuple(PromotedField(**field) for record in records for field in record)

    def _open(
        self,
        table_cls: type[AnyTable],
        layer: str,
        name: str,
        schema: StructType,
        **layout_options,
    ) -> AnyTable:
        if (layer, name) not in self._tables:
            qualified_name = f"{self.namespace(layer)}.{name}"
            folder = f"{self.root}/{layer}/{name}"
            self._tables[layer, name] = table_cls(
                self.spark, qualified_name, folder, schema, **layout_options
            )
        return self._tables[layer, name]
