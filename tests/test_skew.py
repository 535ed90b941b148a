"""Test skew-aware operators against brute-force results, with and without hot keys."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from shelflife.operators import skew
from shelflife.operators.asof import join_as_of
from shelflife.operators.components import find_connected_components
from shelflife.operators.intervals import explode_covering_blocks, numbers_in_block
from shelflife.operators.markov import project_shares
from shelflife.operators.ordered import OrderedGroups
from shelflife.operators.quantiles import exact_quantiles
from tests.support import assert_same_rows, make_df, session_settings

KEYS = [*[None] * 10, *[1] * 20, *range(2, 32)]
NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(params=["no hot keys", "hot keys"])
def either_path(request):
    if request.param == "hot keys":
        request.getfixturevalue("tiny_hot_keys")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 has a third of the rows."""
    return spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detect_hot_keys_flags_only_the_skewed_key(skewed):
    assert_same_rows(
        skewed.where(skew.hot_keys(skewed, ["key"])).select("key").distinct(), [(0,)]
    )
    assert skew.hot_keys(skewed, ["id"]) is None
    assert skew.hot_keys(skewed.limit(0), ["key"]) is None


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(4000).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("looked_up")
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCING):
        joined_df = skew.lookup_join(skewed, lookup_df, ["key"], "left")
        assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
        assert largest_partition_fraction(joined_df) < 0.15
        assert (
            joined_df.exceptAll(skewed.join(lookup_df, "key", "left")).isEmpty()
            and joined_df.count() == 90_000
        )


def test_window_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, NO_BROADCAST_OR_COALESCING):
        numbered_df = (
            OrderedGroups.of(skewed, ["key"], ["id"]).with_row_number("number").rows
        )
        assert largest_partition_fraction(numbered_df.where("number > 0")) < 0.15


def test_ordered_window_functions(spark, either_path):
    rng = random.Random(0)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, None, *range(-3, 9)]))
        for position in range(240)
    ]
    value_col = col("value")
    result = (
        OrderedGroups.of(
            make_df(spark, rows, "key int, turn int, value long"), ["key"], ["turn"]
        )
        .with_previous("previous", value_col)
        .where(col("turn") % 80 >= 30)
        .with_next("next", value_col)
        .with_running_sum("sum", value_col)
        .with_running_min("min", value_col)
        .with_total("rows", lit(1))
    )

    expected = []
    for key in set(KEYS):
        group = [row for row in rows if row[0] == key]
        filtered = [
            (*row, prev_row[2])
            for prev_row, row in zip([(None,) * 3, *group], group)
            if row[1] % 80 >= 30
        ]
        for index, (row, next_row) in enumerate(
            zip(filtered, [*filtered[1:], (None,) * 3])
        ):
            values = [
                window_row[2]
                for window_row in filtered[: index + 1]
                if window_row[2] is not None
            ]
            expected.append(
                (
                    *row,
                    next_row[2],
                    sum(values) if values else None,
                    min(values, default=None),
                    len(filtered),
                )
            )
    assert_same_rows(result.rows, expected)


def test_exact_quantiles(spark, either_path):
    rng = random.Random(1)
    values_by_key = defaultdict(list)
    rows = [(rng.choice(KEYS), rng.choice([None, *range(40)])) for _ in range(300)]
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    assert_same_rows(
        exact_quantiles(
            make_df(spark, rows, "key int, value int"), ["key"], "value", quantiles
        ),
        [
            (
                key,
                *(
                    sorted(values)[math.ceil(quantile * len(values)) - 1]
                    for quantile in quantiles.values()
                ),
            )
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("scanned_versions", [1000, 6])
def test_as_of_join_with_gaps_overlaps_and_reversed_intervals(
    spark, either_path, scanned_versions
):
    rng = random.Random(2)
    timestamps = [datetime(2026, 1, 1) + timedelta(hours=hour) for hour in range(200)]
    versions = []
    for version_id in range(200):
        start, duration_hours = rng.choice(timestamps), rng.choice(
            [None, -2, 0, *range(1, 12), 70]
        )
        end = (
            None if duration_hours is None else start + timedelta(hours=duration_hours)
        )
        versions.append((rng.choice(KEYS), start, f"{version_id:03}", end))
    events = [
        (event_id, rng.choice([*KEYS, 99]), rng.choice(timestamps))
        for event_id in range(400)
    ]

    joined_df = join_as_of(
        make_df(spark, events, "number int, key int, at timestamp_ntz"),
        make_df(
            spark,
            versions,
            "key int, valid_from timestamp_ntz, scd_id string, valid_to timestamp_ntz",
        ),
        ["key"],
        event_id="number",
        event_time="at",
        columns=[],
        scanned_versions=scanned_versions,
    )

    def get_scd_id_as_of(key, event_time):
        key_versions = (
            version[1:] for version in versions if key is not None and version[0] == key
        )
        matches = [
            (start, scd_id)
            for start, scd_id, end in key_versions
            if start <= event_time < (end or datetime.max)
        ]
        return max(matches)[1] if matches else None

    expected = [
        (event_id, get_scd_id_as_of(key, event_time))
        for event_id, key, event_time in events
    ]
    assert_same_rows(joined_df.select("number", "version.scd_id"), expected)


def test_blocks_cover_each_integer_in_range_exactly_once(spark):
    ranges = [(start, end) for start in range(-9, 20) for end in range(-9, 20)]
    blocks_df = explode_covering_blocks(
        make_df(spark, ranges, "first int, end int"), "first", "end"
    )
    exploded_df = blocks_df.select("first", "end", explode(numbers_in_block()))
    assert_same_rows(
        exploded_df,
        [(start, end, number) for start, end in ranges for number in range(start, end)],
    )
    assert blocks_df.groupBy("first", "end").count().agg(F.max("count")).first()[
        0
    ] <= 2 * math.log2(28)


def test_connected_components_of_long_chain_and_star_graphs(spark, either_path):
    chain = random.Random(3).sample(range(40), 40)
    pairs = [
        *zip(chain, chain[1:]),
        *((200, node) for node in [*range(170, 200), *range(201, 230)]),
        (300, 301),
    ]
    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs * 2], "child long, parent long"
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 170) for node in range(171, 230)),
        (301, 300),
    ]
    assert_same_rows(find_connected_components(edges_df), expected)


def test_markov_projection_matches_matrix_power(spark):
    transitions = [
        ("a", "a", 3),
        ("a", "b", 1),
        ("b", "a", 1),
        ("b", "c", 1),
        ("d", "a", 5),
    ]
    projected_df = project_shares(
        make_df(spark, transitions, "source string, target string, count long"),
        make_df(spark, zip("abcd", [6, 0, 1, 1]), "state string, count long"),
        steps=6,
    )
    initial_shares = np.array([6, 0, 1, 1]) / 8
    transition_matrix = [
        [0.75, 0.25, 0, 0],
        [0.5, 0, 0.5, 0],
        [0, 0, 1, 0],
        [1, 0, 0, 0],
    ]
    assert_same_rows(
        projected_df,
        zip(
            "abcd",
            initial_shares,
            initial_shares @ np.linalg.matrix_power(transition_matrix, 6),
        ),
    )
