"""Tests for the HTTP and JDBC connectors. Local files, a stub handler and embedded Derby replace real servers."""

from __future__ import annotations

import io
import urllib.error
import urllib.request
import urllib.response
from email import message_from_string

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelflife import schemas
from shelflife.sources import http, jdbc
from tests.support import (
    assert_same_rows,
    with_runtime_failure,
    make_df,
    session_settings,
    to_sorted_tuples,
)


def test_fetch_returns_one_row_per_url_including_failures(spark, tmp_path):
    (tmp_path / "text").write_text('["é"]', encoding="utf-8")
    (tmp_path / "binary").write_bytes(b"\xff\xfe")
    urls = [(tmp_path / name).as_uri() for name in ("text", "binary", "absent")] + [
        "no address",
        None,
    ]
    responses_df = http.fetch(http.create_url_df(spark, urls), tasks=2).where(
        col("fetched_at").isNotNull()
    )
    assert_same_rows(
        responses_df.drop("fetched_at"),
        [
            (urls[0], 200, '["é"]'),
            (urls[1], 200, None),
            *((url, None, None) for url in urls[2:]),
        ],
    )


def test_fetch_requests_each_url_once_with_timeout(spark, tmp_path):
    class StubHandler(urllib.request.BaseHandler):
        def shop_open(self, request):
            with (tmp_path / request.selector).open("a") as request_log:
                request_log.write(f"{request.timeout}\n")
            headers = message_from_string(
                "Content-Type: application/json; charset=latin-1"
            )
            if request.selector == "slow":
                raise TimeoutError
            if request.selector == "down":
                raise urllib.error.HTTPError(
                    request.full_url, 503, "down", headers, io.BytesIO(b"[]")
                )
            return urllib.response.addinfourl(
                io.BytesIO(b'["\xe9"]'), headers, request.full_url, 200
            )

    urls_df = http.create_url_df(spark, ["shop:down", "shop:fine", "shop:slow"])
    responses_df = http.fetch(
        urls_df, tasks=2, build_opener=lambda: urllib.request.build_opener(StubHandler)
    )
    assert to_sorted_tuples(responses_df.drop("fetched_at")) == [
        ("shop:down", 503, "[]"),
        ("shop:fine", 200, '["é"]'),
        ("shop:slow", None, None),
    ]
    assert [path.read_text() for path in tmp_path.iterdir()] == ["30.0\n"] * 3


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> jdbc.Database:
    return jdbc.open_embedded_database(spark, str(tmp_path_factory.mktemp("derby")))


@pytest.fixture
def table(database, request) -> str:
    """Create a table with a CHECK constraint that would be lost if Spark recreated the table."""
    name = request.node.name
    database.execute(
        f'CREATE TABLE {name} ("id" BIGINT CONSTRAINT {name}_rule CHECK ("id" >= 0), "msg" CLOB)'
    )
    database.execute(f"INSERT INTO {name} VALUES (0, 'stored')")
    return name


def make_messages_df(spark, *rows):
    return make_df(spark, rows, schemas.MESSAGE)


def test_refresh_replaces_rows_and_preserves_constraints(spark, database, table):
    rows = [(1, ""), (2**62, "é\t'\n" * 20_000), (None, None)]
    database.create_if_absent(table, schemas.MESSAGE)
    assert [
        database.refresh(table, make_messages_df(spark, *rows)) for _ in range(2)
    ] == [3, 3]
    assert_same_rows(database.read(table, split_by="id"), rows)
    with pytest.raises(Exception, match="check constraint"):
        database.execute(f"INSERT INTO {table} VALUES (-1, 'against the rule')")


def test_read_balances_requested_partitions_despite_outlier_ids(spark, database, table):
    rows = [(row_id, "") for row_id in [*range(400), None, 2**40, 2**63 - 1]]
    database.refresh(table, make_messages_df(spark, *rows))
    actual_df = jdbc.Database(spark, database.url, {"numPartitions": "24"}).read(
        table, split_by="id"
    )
    assert_same_rows(actual_df, rows)
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(actual_df.groupBy(spark_partition_id()).count())
    ]
    # The first partition also contains the row with a null ID.
    assert (
        len(partition_sizes) == 24
        and max(partition_sizes[0] - 1, *partition_sizes[1:]) <= 25
    )


def test_refresh_retries_after_duplicate_inserts(spark, database, table, monkeypatch):
    original_insert = jdbc.Database._insert
    insert_counts = iter([2, 1, 2, 2, 2])

    def insert_repeatedly(self, name, df):
        for _ in range(next(insert_counts)):
            original_insert(self, name, df)

    monkeypatch.setattr(jdbc.Database, "_insert", insert_repeatedly)
    assert database.refresh(table, make_messages_df(spark, (1, "once"))) == 1
    assert to_sorted_tuples(database.read(table)) == [(1, "once")]
    with pytest.raises(jdbc.RowCountMismatchError):
        database.refresh(table, make_messages_df(spark, (1, "never once")))


def test_append_is_atomic(spark, database, table):
    with pytest.raises(Exception, match="check constraint"):
        database.append(
            table, make_messages_df(spark, (1, "fine"), (-1, "against the rule"))
        )
    with pytest.raises(Exception, match="check constraint"):
        database.append(
            table,
            make_messages_df(spark, (-1, "against the rule")),
            replacing='"id" = 0',
        )
    with pytest.raises(Exception, match="planned failure"):
        database.append(
            table, with_runtime_failure(make_messages_df(spark, (1, "fine")))
        )
    assert (
        database.append(table, make_messages_df(spark, (0, "stored"), (None, None)))
        == 2
    )
    assert to_sorted_tuples(database.read(table)) == [
        (None, None),
        (0, "stored"),
        (0, "stored"),
    ]


def test_database_uses_session_config_and_omits_password_from_repr(spark):
    assert jdbc.get_configured_database(spark) is None
    # The URL and password are dummy test values.
    settings = {
        "spark.shelflife.jdbc.url": "jdbc:example://serving",
        "spark.shelflife.jdbc.password": "not-a-secret",
    }
    with session_settings(spark, settings):
        database = jdbc.get_configured_database(spark)
    assert (database.url, database.options) == (
        "jdbc:example://serving",
        {"password": "not-a-secret"},
    )
    assert "not-a-secret" not in repr(database)
