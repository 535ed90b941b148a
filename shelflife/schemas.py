"""Schemas for the product data in each layer."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelflife.operators.dimension import Dimension

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTES = {
    "title": _TEXT,
    "price": _DOUBLE,
    "category": _TEXT,
    "description": _TEXT,
    "rating_rate": _DOUBLE,
    "rating_count": _LONG,
}
_PRICE_MEASURES = {
    "product_count": _LONG,
    "avg_price": _DOUBLE,
    "min_price": _DOUBLE,
    "max_price": _DOUBLE,
    "avg_rating": _DOUBLE,
}

# The description is not tracked because rewording it should not create a new SCD2 version.
PRODUCT = Dimension(
    keys=("product_id",),
    attributes=tuple(_ATTRIBUTES),
    tracked=("title", "price", "category", "rating_rate", "rating_count"),
)

# Inputs.
RESPONSE = _struct(
    response_id=_LONG,
    dt=_DATE,
    url=_TEXT,
    fetched_at=_TIME,
    http_status=IntegerType(),
    body=_TEXT,
)
PAYLOAD = _struct(
    id=_LONG,
    title=_TEXT,
    price=_DOUBLE,
    category=_TEXT,
    description=_TEXT,
    image=_TEXT,
    rating=_struct(rate=_DOUBLE, count=_LONG),
    tags=ArrayType(_TEXT),
    shipping=_struct(weight_kg=_DOUBLE, box=_struct(length_cm=_LONG, width_cm=_LONG)),
)
FEED = _struct(id=_LONG, **_ATTRIBUTES, image=_TEXT, ingested_at=_TEXT, dt=_DATE)
TEXT_FEED = _struct(**dict.fromkeys(FEED.names, _TEXT) | {"dt": _DATE})
PRICE_EDIT = _struct(
    edit_id=_LONG, product_id=_LONG, new_price=_DOUBLE, requested_at=_TIME
)
JOB_RUN = _struct(
    run_id=_LONG, job_name=_TEXT, dt=_DATE, started_at=_TIME, outcome=_TEXT
)

# Stored tables.
STAGING = _struct(product_id=_LONG, **_ATTRIBUTES, stg_updated_at=_TIME)
HISTORY = _struct(
    scd_id=_TEXT,
    product_id=_LONG,
    **_ATTRIBUTES,
    stg_updated_at=_TIME,
    updated_at=_TIME,
    valid_from=_TIME,
    valid_to=_TIME,
)
OBSERVATION = _struct(product_id=_LONG, dt=_DATE, **_ATTRIBUTES)
DAILY_PRICES = _struct(category=_TEXT, agg_date=_DATE, **_PRICE_MEASURES)
CATEGORY_SUMMARY = _struct(
    category=_TEXT, **_PRICE_MEASURES, total_ratings=_LONG, computed_at=_TIME
)
ID_SKETCH = _struct(dt=_DATE, category=_TEXT, row_count=_LONG, ids=BinaryType())
PRICE_ALERT = _struct(
    dt=_DATE,
    id=_LONG,
    price=_DOUBLE,
    staged_price=_DOUBLE,
    category=_TEXT,
    direction=_TEXT,
)
MESSAGE = _struct(id=_LONG, msg=_TEXT)
LEDGER = _struct(
    dt=_DATE,
    raw_rows=_LONG,
    rejected_rows=_LONG,
    inserted=_LONG,
    changed=_LONG,
    staged_rows=_LONG,
    history_rows=_LONG,
)
