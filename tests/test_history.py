"""Tests for the SCD2 operators on a composite-key dimension, against a pure Python simulation of daily snapshots."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from shelflife.operators import scd2, versions
from shelflife.operators.dimension import Dimension
from shelflife.session import checkpoint
from tests.support import assert_same_rows, make_df

SHELF_DIMENSION = Dimension(
    keys=("shop", "item"), attributes=("stock", "note"), tracked=("stock",)
)
OBSERVATION_SCHEMA = (
    "shop string, item int, stock int, note string, valid_from timestamp_ntz"
)
VERSION_COLUMNS = ("shop", "item", "stock", "note", "valid_from", "valid_to")
TIMES = [datetime(2026, 1, 1) + timedelta(days=day) for day in range(6)]


@pytest.fixture(scope="module")
def observations() -> list[tuple]:
    rng = random.Random(0)
    return [
        (shop, item, rng.choice([None, 1, 1, 2]), rng.choice("abc"), timestamp)
        for timestamp in TIMES
        for shop in "xy"
        for item in range(60)
        if rng.random() < 0.7
    ]


def simulate_history(observations: list[tuple]) -> list[tuple]:
    history, open_versions = [], {}
    for shop, item, stock, note, timestamp in observations:
        current = open_versions.get((shop, item))
        if current and current[2] == stock:
            continue
        if current:
            current[-1] = timestamp
        open_versions[shop, item] = [shop, item, stock, note, timestamp, None]
        history.append(open_versions[shop, item])
    return list(map(tuple, history))


def source_at(spark, observations, timestamp):
    return make_df(
        spark, [row for row in observations if row[-1] == timestamp], OBSERVATION_SCHEMA
    ).drop("valid_from")


def test_sequential_snapshots_build_valid_history(spark, observations):
    history_df = scd2.initial_versions(
        source_at(spark, observations, TIMES[0]), SHELF_DIMENSION, TIMES[0]
    )
    for timestamp in TIMES[1:]:
        history_df = checkpoint(
            scd2.apply_snapshot(
                history_df,
                source_at(spark, observations, timestamp),
                SHELF_DIMENSION,
                timestamp,
            )
        )
    assert_same_rows(
        history_df.select(*VERSION_COLUMNS), simulate_history(observations)
    )
    assert versions.defects(history_df, SHELF_DIMENSION).isEmpty()
    assert history_df.select("scd_id").distinct().count() == history_df.count()

    reapplied_df = scd2.apply_snapshot(
        history_df,
        source_at(spark, observations, TIMES[-1]),
        SHELF_DIMENSION,
        TIMES[-1],
    )
    assert_same_rows(reapplied_df, history_df)


def test_only_attributes_can_be_tracked():
    with pytest.raises(ValueError, match="colour"):
        Dimension(keys=("item",), attributes=("stock",), tracked=("colour",))
