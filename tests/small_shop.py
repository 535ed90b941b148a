"""Three days of test data for a fictional six-product shop, with hand-computed expected warehouse tables."""

from __future__ import annotations

import json
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflife import schemas
from shelflife.plans.ingest import import_dumps
from shelflife.warehouse import Warehouse
from tests.support import make_df

DAY_1, DAY_2, DAY_3 = DAYS = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]

# Columns: id, title, price, category, description, rating and review count.
DUMPS = {
    DAY_1: [
        (1, "Kettle", 20.0, "home", "steel", 4.0, 10),
        (2, "Lamp", 40.0, "home", "desk", 3.0, 20),
        (3, "Cable", 5.0, "tech", "usb", None, None),
        (4, "Mouse", 15.0, "tech", "wired", 5.0, 30),
        (5, "Kite", 12.0, "toys", "red", 2.0, 4),
    ],
    # Kettle: discounted. Lamp: description change only. Cable: first rating. Mouse: delisted. Hub: new.
    DAY_2: [
        (1, "Kettle", 1.24, "home", "steel", 4.0, 10),
        (2, "Lamp", 40.0, "home", "floor", 3.0, 20),
        (3, "Cable", 5.0, "tech", "usb", 4.0, 2),
        (5, "Kite", 12.0, "toys", "red", 2.0, 4),
        (6, "Hub", 25.0, "tech", "4-port", 3.5, 8),
    ],
    # Kettle: discount ends. Lamp: price increase. Kite: recategorized, emptying "toys". Hub: description change only.
    DAY_3: [
        (1, "Kettle", 20.0, "home", "steel", 4.0, 10),
        (2, "Lamp", 44.0, "home", "floor", 3.0, 20),
        (3, "Cable", 5.0, "tech", "usb", 4.0, 2),
        (5, "Kite", 12.0, "home", "red", 2.0, 4),
        (6, "Hub", 25.0, "tech", "7-port", 3.5, 8),
    ],
}
STAGED = [(*product, datetime.combine(DAY_3, time.min)) for product in DUMPS[DAY_3]]
STAGED += [(*DUMPS[DAY_1][3], datetime.combine(DAY_1, time.min))]
VERSIONS = [
    (1, 20.0, "steel", DAY_1, DAY_2),
    (1, 1.24, "steel", DAY_2, DAY_3),
    (1, 20.0, "steel", DAY_3, None),
    (2, 40.0, "desk", DAY_1, DAY_3),
    (2, 44.0, "floor", DAY_3, None),
    (3, 5.0, "usb", DAY_1, DAY_2),
    (3, 5.0, "usb", DAY_2, None),
    (4, 15.0, "wired", DAY_1, None),
    (5, 12.0, "red", DAY_1, DAY_3),
    (5, 12.0, "red", DAY_3, None),
    (6, 25.0, "4-port", DAY_2, None),
]
DAILY_PRICES = [
    ("home", DAY_1, 2, 30.0, 20.0, 40.0, 3.5),
    ("tech", DAY_1, 2, 10.0, 5.0, 15.0, 5.0),
    ("toys", DAY_1, 1, 12.0, 12.0, 12.0, 2.0),
    ("home", DAY_2, 2, 20.62, 1.24, 40.0, 3.5),
    ("tech", DAY_2, 3, 15.0, 5.0, 25.0, 4.17),
    ("toys", DAY_2, 1, 12.0, 12.0, 12.0, 2.0),
    ("home", DAY_3, 3, 25.33, 12.0, 44.0, 3.0),
    ("tech", DAY_3, 3, 15.0, 5.0, 25.0, 4.17),
]
SUMMARY = [
    ("home", 3, 25.33, 12.0, 44.0, 3.0, 34, datetime(2024, 2, 1)),
    ("tech", 3, 15.0, 5.0, 25.0, 4.17, 40, datetime(2024, 2, 1)),
]
LEDGER = [
    (DAY_1, 5, 0, 5, 0, 5, 5),
    (DAY_2, 5, 0, 1, 2, 6, 8),
    (DAY_3, 5, 0, 0, 3, 6, 11),
]


def make_response_body(day: date) -> str:
    """Serialize the day's dump as a JSON API response body."""
    fields = ("id", "title", "price", "category", "description")
    return json.dumps(
        [
            dict(zip(fields, row), rating={"rate": row[-2], "count": row[-1]})
            for row in DUMPS[day]
        ]
    )


def responses(
    spark: SparkSession, *attempts: tuple[date, int | None, str | None]
) -> DataFrame:
    """Build one page's response log from chronological (day, status, body) attempts. Defaults to the three dumps."""
    attempts = attempts or [(day, 200, make_response_body(day)) for day in DAYS]
    rows = [
        (n, day, "products", datetime.combine(day, time(0, n)), *rest)
        for n, (day, *rest) in enumerate(attempts)
    ]
    return make_df(spark, rows, schemas.RESPONSE)


def ingest_dumps(warehouse: Warehouse, dumps: dict[date, list[tuple]]) -> None:
    rows = [
        (*row, None, f"{day}T00:05:00+00:00", day)
        for day, products in dumps.items()
        for row in products
    ]
    import_dumps(
        make_df(warehouse.spark, rows, schemas.FEED).coalesce(1), warehouse.raw.root
    )


def read_versions(warehouse: Warehouse) -> DataFrame:
    """Read the history table, projected to match :data:`VERSIONS`."""
    validity_columns = (col(name).cast("date") for name in ("valid_from", "valid_to"))
    return warehouse.history.read().select(
        "product_id", "price", "description", *validity_columns
    )
