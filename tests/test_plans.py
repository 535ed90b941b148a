"""Tests for physical plan properties that results on small data would not reveal: data scanned and shuffle counts."""

from __future__ import annotations

import re

import pytest

from shelflife import feed
from shelflife.queries.directory import all_queries
from shelflife.schemas import PAYLOAD, PRODUCT
from shelflife.sources.datasets import read_dataset
from tests.support import get_physical_plan, session_settings

QUERIES = all_queries()
# Maximum shuffles per query, assuming no skewed keys and no table small enough to broadcast.
EXPECTED_SHUFFLES = {
    "current_versions": 0,
    "flatten_nested": 0,
    "key_lookup": 0,
    "parse_json_array": 0,
    "typed_projection": 0,
    "catalog_as_of": 1,
    "dedup_by_key": 1,
    "history_change_log": 1,
    "history_integrity_audit": 1,
    "history_with_delistings": 1,
    "price_cut_check": 1,
    "temporary_discounts": 1,
    "time_weighted_prices": 1,
    "weighted_category_ratings": 1,
    "catalog_changes_between": 2,
    "layer_reconciliation": 2,
    "scd2_detect_changes": 2,
    "top_price_movers": 2,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(
    spark, awkward, name
):
    plan = get_physical_plan(QUERIES[name](spark, str(awkward)))
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("key_lookup", "EqualTo(product_id,1)"),
        ("current_versions", "IsNull(valid_to)"),
        ("catalog_as_of", "LessThanOrEqual(valid_from"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward, name, pushed):
    assert (
        pushed
        in re.search(
            r"PushedFilters: \[(.*?)\]",
            get_physical_plan(QUERIES[name](spark, str(awkward))),
        )[1]
    )


@pytest.mark.parametrize(
    "name",
    ["scd2_detect_changes", "daily_catalog_diff", "key_history", "edits_as_of_join"],
)
def test_unused_description_column_is_pruned(spark, awkward, name):
    assert "description" not in get_physical_plan(QUERIES[name](spark, str(awkward)))


def test_response_body_is_parsed_once(spark, awkward):
    assert (
        get_physical_plan(QUERIES["parse_json_array"](spark, str(awkward))).count(
            "from_json"
        )
        == 1
    )


def test_partial_deduplication_runs_before_shuffle(spark, awkward):
    plan = get_physical_plan(
        feed.get_latest_observations(read_dataset(spark, str(awkward), "raw_products"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
