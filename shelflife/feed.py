"""The product feed: daily dumps with one row per received object, including duplicates and conflicting records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, StructField, StructType

from shelflife import schemas
from shelflife.functions.clock import parse_iso_date, start_of_day
from shelflife.functions.keys import is_key_not_null
from shelflife.operators.dedup import deduplicate_by_key, deduplicate_by_key_and_time
from shelflife.operators.projection import project_to_schema
from shelflife.operators.timeline import changes_in
from shelflife.schemas import PRODUCT

# High-cardinality columns: values are nearly unique per product.
FREE_TEXT_COLUMNS = ("title", "description", "image")

# Raw files name nested fields by their path in the payload.
_RAW_COLUMN_NAMES = {"rating_rate": "rating.rate", "rating_count": "rating.count"}
RAW_FEED_SCHEMA = StructType(
    [
        StructField(_RAW_COLUMN_NAMES.get(f.name, f.name), f.dataType)
        for f in schemas.FEED
    ]
)


@dataclass(frozen=True)
class PromotedField:
    """A payload field promoted to an extra staging column, defined by its dotted ``path`` and SQL type."""

    path: str
    data_type: str

    @property
    def name(self) -> str:
        return self.path.replace(".", "_")


def with_promoted_fields(
    schema: StructType, adopted: Sequence[PromotedField]
) -> StructType:
    """Return ``schema`` extended with a column for each promoted field in ``adopted``."""
    return StructType(
        [
            *schema,
            *(
                StructField(field.name, DataType.fromDDL(field.data_type))
                for field in adopted
            ),
        ]
    )


def with_raw_column_names(feed: DataFrame) -> DataFrame:
    """Rename ``rating_rate`` and ``rating_count`` to the dotted names used in raw files."""
    return feed.withColumnsRenamed(_RAW_COLUMN_NAMES)


def with_feed_column_names(landed: DataFrame) -> DataFrame:
    """Rename raw columns to their feed names. Inverse of :func:`with_raw_column_names`."""
    return landed.withColumnsRenamed(
        {raw_name: name for name, raw_name in _RAW_COLUMN_NAMES.items()}
    )


def is_late() -> Column:
    """Return whether a row was ingested after its partition date."""
    return coalesce(parse_iso_date(col("ingested_at")) > col("dt"), lit(False))


def cast_to_staging_types(
    feed: DataFrame,
    count_failures_as: str | None = None,
    adopted: Sequence[PromotedField] = (),
) -> DataFrame:
    """Select ``product_id``, ``dt`` and the attributes, cast from any source type to their staging types."""
    target_schema = with_promoted_fields(schemas.OBSERVATION, adopted)
    return project_to_schema(
        feed, target_schema, {"product_id": "id"} | _RAW_COLUMN_NAMES, count_failures_as
    )


def declared(landed: DataFrame, adopted: Sequence[PromotedField] = ()) -> DataFrame:
    """Project raw rows to the declared feed schema plus the promoted fields in ``adopted``."""
    paths = {field.name: field.path for field in adopted}
    # A source field named ``a_b`` must not be mistaken for the promoted field ``a.b``.
    conflicting_names = (name for name, path in paths.items() if name != path)
    return project_to_schema(
        landed.drop(*conflicting_names),
        with_promoted_fields(schemas.FEED, adopted),
        _RAW_COLUMN_NAMES | paths,
    )


def filter_with_product_id(products: DataFrame) -> DataFrame:
    """Return rows with a non-null product id."""
    return products.where(is_key_not_null(PRODUCT.keys))


def filter_missing_product_id(products: DataFrame) -> DataFrame:
    """Return rows with a null product id."""
    return products.where(~is_key_not_null(PRODUCT.keys))


def get_daily_observations(feed: DataFrame) -> DataFrame:
    """Deduplicate to one row per product and day, keeping the row whose attributes sort highest."""
    return deduplicate_by_key(
        filter_with_product_id(cast_to_staging_types(feed)),
        [*PRODUCT.keys, "dt"],
        PRODUCT.attributes,
    )


def get_product_timelines(feed: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_daily_observations`, partitioned by product and sorted by day for windowing."""
    return deduplicate_by_key_and_time(
        filter_with_product_id(cast_to_staging_types(feed)),
        PRODUCT.keys,
        "dt",
        PRODUCT.attributes,
    )


def changes(feed: DataFrame) -> DataFrame:
    """Return each product's first observation and later changes as snapshot rows. Unchanged rows add no history."""
    return to_snapshot_rows(changes_in(get_product_timelines(feed), PRODUCT, ["dt"]))


def get_latest_observations(
    feed: DataFrame, adopted: Sequence[PromotedField] = ()
) -> DataFrame:
    """Return each product's latest row from :func:`get_daily_observations`. Promoted fields break remaining ties."""
    order_by = ["dt", *PRODUCT.attributes, *(field.name for field in adopted)]
    return deduplicate_by_key(
        filter_with_product_id(cast_to_staging_types(feed, adopted=adopted)),
        PRODUCT.keys,
        order_by,
    )


def to_staging_rows(
    observations: DataFrame, adopted: Sequence[PromotedField] = ()
) -> DataFrame:
    """Convert observations to staging rows, with ``stg_updated_at`` set to the start of their day."""
    staged_df = observations.withColumn("stg_updated_at", start_of_day(col("dt")))
    return staged_df.select(*schemas.STAGING.names, *(field.name for field in adopted))


def to_snapshot_rows(observations: DataFrame) -> DataFrame:
    """Convert observations to snapshot rows, with ``valid_from`` set to their staging load time."""
    return to_staging_rows(observations).withColumn("valid_from", col("stg_updated_at"))
