"""Small synthetic datasets with far more edge cases than real data.

Values are sampled from short lists so that ties, conflicts, nulls and boundary timestamps are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_datasets

_TITLES = [
    None,
    "",
    " ",
    "Kettle",
    "kettle",
    "Kettle ",
    "café",
    "café",
    "￮",
    "\U0001f600",
    "a\tb\n",
]
_CATEGORIES = [None, "", "home", "Home", "tech", 'it\'s "new"']
_PRICES = [None, -1.0, 0.0, 0.125, 1.005, 10.0, 10.0, 12.5, 8.0, 12.51, 1000.0]
_RATES = [None, 0.0, 4.5, 4.5, 5.0, 7.0]
_COUNTS = [None, -1, 0, 3, 3, 2**32 - 1, 2**32]
# Synthetic numeric strings, deliberately malformed for the tests.
_NUMERIC_STRINGS = ["07", "7.0", "7.7", "+7", " 7 ", "7e0", "-3.9"]
_NUMERIC_STRINGS += ["12,5", "$3", "NaN", "Infinity", "1e999", "", "9" * 23, None]
_SCHEMA_DRIFT_OVERRIDES = [
    {},
    {},
    {},
    {"rating": "unrated"},
    {"title": 12},
    {"ID": True},
    {"a": {"b": {"c": {"d": {"e": 1}}}}},
]
_STATUSES = [*[200] * 6, None, 204, 500]
_BAD_BODIES = [
    None,
    "",
    "<html></html>",
    '{"error": 1}',
    '[{"id": 1}',
    '[{"id": 1}] x',
    "null",
    "[1], [2]",
]


def write_edge_case_data(folder: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    choice = rng.choice
    # Product 1 is a hot key with a third of the rows.
    product_ids = [None, -5, *range(2, 30), *[1] * 15]
    days = [
        date(2026, 1, 1) + timedelta(days=offset)
        for offset in (0, 1, 2, 5, 6, 7, 15, 16)
    ]
    # Cover noon, month ends, timestamps exactly 30 days apart, and a time in New York's DST gap.
    timestamps = [
        datetime(2025, 10, 29, 12) + timedelta(days=n)
        for n in (-60, -30, -29, 0, 1, 2.5, 30, 31, 60, 70)
    ]
    timestamps += [
        timestamps[3] + timedelta(microseconds=offset) for offset in (-1, 1)
    ] + [datetime(2025, 3, 9, 2, 30, 0, 250000)]

    def make_attributes(baseline: dict | None = None) -> dict:
        sampled = {
            "title": choice(_TITLES),
            "price": choice(_PRICES),
            "category": choice(_CATEGORIES),
            "description": choice(
                [
                    None,
                    "",
                    "steel",
                    "steel",
                    "x" * 33_000 if rng.random() < 0.02 else "wood",
                ]
            ),
            "rating_rate": choice(_RATES),
            "rating_count": choice(_COUNTS),
        }
        return {
            name: value if not baseline or rng.random() < 0.12 else baseline[name]
            for name, value in sampled.items()
        }

    baselines = {product_id: make_attributes() for product_id in [*product_ids, 40]}

    def make_feed_row(day: date) -> dict:
        product_id = choice(product_ids)
        ingest_date = day + timedelta(days=choice([0, 0, 0, 2]) + (day == days[3]))
        ingested_at = f"{ingest_date}T{choice(['00:00:00', '23:59:59.999999'])}+00:00"
        image = choice([None, "", f"{product_id}.jpg"])
        return {
            "id": product_id,
            **make_attributes(baselines[product_id]),
            "image": image,
            "ingested_at": ingested_at,
            "dt": day,
        }

    def stringify_numbers(row: dict) -> dict:
        numeric_columns = ("id", "price", "rating_rate", "rating_count")
        return row | {
            name: choice(
                [
                    choice(_NUMERIC_STRINGS),
                    None if row[name] is None else str(row[name]),
                ]
            )
            for name in numeric_columns
        }

    def make_payload(row: dict) -> dict:
        rating = choice(
            [
                None,
                {"rate": row["rating_rate"], "count": row["rating_count"]},
                {"rate": 4.5, "count": 3},
            ]
        )
        shipping = choice(
            [
                None,
                {"weight_kg": 1.5, "box": None},
                {"weight_kg": None, "box": {"length_cm": 3}},
            ]
        )
        flat_fields = {
            name: row[name]
            for name in ("id", "title", "price", "category", "description", "image")
        }
        return flat_fields | {
            "rating": rating,
            "tags": choice([None, [], ["a", None]]),
            "shipping": shipping,
        }

    def make_response_body() -> str | None:
        if rng.random() < 0.25:
            return choice(_BAD_BODIES)
        payloads = [
            make_payload(choice([dict, stringify_numbers])(make_feed_row(days[0])))
            | choice(_SCHEMA_DRIFT_OVERRIDES)
            for _ in range(choice([0, 9]))
        ]
        elements = rng.sample([*payloads, None, 3, "{}", [], {}], k=len(payloads) + 2)
        return json.dumps(
            elements, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        ) + choice(["", " \n"])

    def make_history_row(index: int) -> dict:
        product_id = choice(product_ids)
        valid_from = choice(timestamps)
        audit_fields = {
            "stg_updated_at": valid_from,
            "updated_at": valid_from,
            "valid_from": valid_from,
        }
        attributes = make_attributes(baselines[product_id]) | choice(
            [{}, {"price": choice(_PRICES)}]
        )
        key_fields = {
            "scd_id": f"{rng.getrandbits(32):08x}{index}",
            "product_id": product_id,
        }
        # Never leave a version that starts in 2026 open: a snapshot at the end of 2025 correctly refuses to close it.
        valid_to = choice(
            [
                None if valid_from.year < 2026 else valid_from,
                choice(timestamps),
                choice(timestamps),
            ]
        )
        return key_fields | attributes | audit_fields | {"valid_to": valid_to}

    feed_rows = [make_feed_row(choice(days)) for _ in range(450)] + [
        make_feed_row(date(2026, 1, 10)) | {"id": None}
    ]
    load_times = [*timestamps, datetime(2026, 1, 12)]
    return write_datasets(
        folder,
        raw_products=feed_rows + feed_rows[:40],
        raw_products_text=[
            stringify_numbers(make_feed_row(choice([days[-1], date(2026, 1, 29)])))
            for _ in range(60)
        ],
        api_products=[make_payload(make_feed_row(days[0])) for _ in range(30)],
        api_responses=[
            (
                response_id,
                choice(days[:3]),
                f"page/{choice(range(5))}",
                choice(timestamps[-3:]),
                choice(_STATUSES),
                make_response_body(),
            )
            for response_id in range(60)
        ]
        + [(60, days[3], "page/0", timestamps[0], 503, "[]")],
        stg_products=[
            {
                "product_id": product_id,
                **make_attributes(baselines[product_id]),
                "stg_updated_at": choice(load_times),
            }
            for product_id in [None, -5, 40, *range(1, 25)]
        ],
        product_history=[make_history_row(index) for index in range(300)],
        price_edits=[
            (
                edit_id,
                choice([1, 99, choice(product_ids[1:])]),
                choice(_PRICES),
                choice(timestamps),
            )
            for edit_id in range(120)
        ],
        price_daily_agg=[
            (
                choice(_CATEGORIES),
                date(2025, 12, 31) - timedelta(days=choice([0, 0, 1, 6, 7, 8, 14, 40])),
                choice([0, 1, 5]),
            )
            + tuple(choice(_PRICES) for _ in range(4))
            for _ in range(90)
        ],
        job_runs=[
            (
                run_id,
                choice(["stage", "stage", "snapshot", "aggregate", "publish"]),
                choice([*days, date(2026, 1, 4)]),
                datetime(2026, 1, 1) + timedelta(hours=8 * rng.randrange(20)),
                choice([*["success"] * 5, "failed", None]),
            )
            for run_id in rng.sample(range(60), k=60)
        ],
    )
