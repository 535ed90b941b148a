"""Tests for deduplicating, merging, updating and projecting keyed rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelflife.operators.dedup import deduplicate_by_key, deduplicate_with_counts
from shelflife.operators.merge import (
    DuplicateKeyError,
    get_new_records,
    update_from,
    update_where,
    upsert,
    upsert_unless_older,
)
from shelflife.operators.projection import lookup, project_to_schema
from tests.support import assert_same_rows, make_df

KEYED_SCHEMA = "key int, text string"


def test_deduplicate_keeps_max_row_with_nulls_lowest_and_strings_ordered_by_code_point(
    spark,
):
    rows = [
        (1, None, 9),
        (1, "a", 1),
        (1, "a", 1),
        (1, "B", 5),
        (None, "￮", 2),
        (None, "\U0001f600", None),
    ]
    df = make_df(spark, rows, "key int, text string, number int")
    assert_same_rows(
        deduplicate_by_key(df, ["key"], ["text", "number"]),
        [(1, "a", 1), (None, "\U0001f600", None)],
    )
    counts_df = deduplicate_with_counts(df, ["key"], ["text", "number"])
    assert_same_rows(counts_df, [(1, "a", 1, 4, 3), (None, "\U0001f600", None, 2, 2)])


def test_upsert_updates_inserts_and_keeps_rows_without_matching_null_keys(spark):
    target_df = make_df(
        spark,
        [(1, "old"), (1, "old again"), (2, "stays"), (None, "stored")],
        KEYED_SCHEMA,
    )
    batch_df = make_df(
        spark,
        [(None, 1), ("new", 3), ("sent", None), ("sent", None)],
        "text string, key int",
    )
    assert_same_rows(
        upsert(target_df, batch_df, ["key"], action_column="action"),
        [
            (1, None, "updated"),
            (2, "stays", "kept"),
            (3, "new", "inserted"),
            (None, "stored", "kept"),
            *[(None, "sent", "inserted")] * 2,
        ],
    )


def test_upsert_rejects_batch_with_duplicate_keys(spark):
    with pytest.raises(DuplicateKeyError, match="2 rows"):
        upsert(
            make_df(spark, [], KEYED_SCHEMA),
            make_df(spark, [(1, "a"), (1, "a")], KEYED_SCHEMA),
            ["key"],
        )


def test_older_row_does_not_overwrite_newer_row(spark):
    schema = f"{KEYED_SCHEMA}, time int"
    target_df = make_df(spark, [(key, "stored", 5) for key in (1, 2, 3)], schema)
    batch_df = make_df(
        spark,
        [(1, "older", 4), (2, "as old", 5), (3, "later", 6), (4, "new", 0)],
        schema,
    )
    merged_df = upsert_unless_older(target_df, batch_df, ["key"], col("time"))
    assert_same_rows(
        merged_df.drop("time"), [(1, "stored"), (2, "as old"), (3, "later"), (4, "new")]
    )


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, [(1, 2), (0, 2), (None, 2)], "a int, b int")
    assert_same_rows(
        update_where(df, "a > 0", {"a": col("b"), "b": col("a")}),
        [(2, 1), (0, 2), (None, 2)],
    )
    with pytest.raises(ValueError, match="do not exist"):
        update_where(df, "true", {"c": 1})


def test_update_from_assigns_nulls_and_ignores_unknown_keys(spark):
    target_df = make_df(spark, [(1, "a"), (2, "b"), (None, "c")], KEYED_SCHEMA)
    updates_df = make_df(spark, [(1, None), (9, "x")], KEYED_SCHEMA)
    assert_same_rows(
        update_from(target_df, updates_df, ["key"]), [(1, None), (2, "b"), (None, "c")]
    )


def test_get_new_records_uses_null_safe_equality(spark):
    batch_df = make_df(spark, [(1, None), (1, ""), (1, "")], KEYED_SCHEMA)
    existing_df = make_df(spark, [(1, None)], KEYED_SCHEMA)
    assert_same_rows(get_new_records(batch_df, existing_df, ["key", "text"]), [(1, "")])


def test_projection_renames_casts_fills_and_counts_cast_failures(spark):
    df = make_df(
        spark, [("7.7", "x"), (None, "4.5")], "id string, `rating.rate` string"
    )
    target_schema = StructType.fromDDL("key long, rate double, absent string")
    projected_df = project_to_schema(
        df,
        target_schema,
        {"key": "id", "rate": "rating.rate"},
        count_failures_as="lost",
    )
    assert_same_rows(projected_df, [(7, None, None, 1), (None, 4.5, None, 0)])


def test_lookup_returns_no_rows_for_unknown_or_null_key(spark):
    df = make_df(spark, [(1, None), (None, "b")], KEYED_SCHEMA)
    assert_same_rows(lookup(df, {"key": 1}, ["text"]), [(None,)])
    assert lookup(df, {"key": 2}).isEmpty() and lookup(df, {"key": None}).isEmpty()
