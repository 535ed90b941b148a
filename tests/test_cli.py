"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import inspect
import json

import pytest

from shelflife.cli import main
from shelflife.reports import REPORTS
from tests import small_shop as shop
from tests.support import assert_same_rows, reopen_warehouse, to_sorted_tuples


@pytest.fixture
def command(warehouse, capsys):
    """Provide a function that runs a CLI command on the warehouse and returns its parsed JSON report, if any."""

    def run(*args: object) -> object:
        main([*map(str, args), "--root", warehouse.root, "--name", warehouse.name])
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_pipeline_ingests_url_and_records_price_correction_in_history(
    spark, warehouse, command, tmp_path
):
    page = tmp_path / "products.json"
    page.write_text(
        shop.make_response_body(shop.DAY_1).replace(
            '"id": 5', '"id": 5, "colour": "red"'
        )
    )
    report = command(
        "run", "--url", page.as_uri(), "--days", shop.DAY_1, "--infer-schema"
    )["2024-01-30"]
    assert (report["ingest"]["rows"], report["staging"]["staged_rows"]) == (5, 5)
    assert command("adopt", "colour=string") == {"staged_rows": 5}
    assert (
        reopen_warehouse(warehouse).staging.read().where("colour = 'red'").count() == 1
    )

    assert command(
        "update", "--where", "product_id = 1", "--set", "price=price / 2"
    ) == {"staged_rows": 5}
    assert command("marts", "--as-of", "2024-01-30T15:00+03:00") == {
        "versions_opened": 1,
        "daily_price_rows": 3,
    }
    assert command("publish")["product_history"] == {"rows": 6, "quarantined": 0}
    assert command("summary") == {"categories": 3}
    assert sum(command("scripts").values()) == 4

    command("history", 1, "--output", tmp_path / "kettle")
    history_df = spark.read.parquet(str(tmp_path / "kettle")).selectExpr(
        "version_no", "price", "string(valid_to)"
    )
    assert to_sorted_tuples(history_df) == [
        (1, 20.0, "2024-01-30 12:00:00"),
        (2, 10.0, None),
    ]
    command("catalog", "--as-of", "2024-01-30T11:59", "--output", tmp_path / "before")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "before")).select("product_id", "price")
    )[0] == (1, 20.0)
    min_price_sql = (
        f"SELECT min(min_price) FROM {warehouse.name}_serving.category_summary"
    )
    command("sql", min_price_sql, "--output", tmp_path / "min")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "min"))) == [(5.0,)]


def test_day_can_be_retried_compacted_loaded_and_rolled_back(command, tmp_path):
    page = tmp_path / "products.json"
    as_of_args = ("--as-of", shop.DAY_2)
    retry_args = (
        "retry",
        "--url",
        page.as_uri(),
        "--tries",
        2,
        "--pause",
        0,
        "--fetch-tasks",
        1,
        *as_of_args,
    )
    with pytest.raises(SystemExit, match="no try has landed"):
        command(*retry_args)
    page.write_text(shop.make_response_body(shop.DAY_2))
    assert [
        (attempt["landed"], attempt["stored_rows"]) for attempt in command(*retry_args)
    ] == [(True, 5)]
    assert command("compact", shop.DAY_2)["2024-01-31"]["files_after"] == 1
    assert command("run", "--strict", *as_of_args)["2024-01-31"]["summary_rows"] == 3
    assert command("roll-back", shop.DAY_1)["history"] == {"removed": 5, "changed": 0}
    assert command("publish", "--changes")["product_history"]["rows"] == 0


def test_restored_history_can_be_audited_and_repaired(
    spark, awkward, command, tmp_path
):
    def count_defects(output_name: str) -> int:
        command("report", "history_integrity_audit", "--output", tmp_path / output_name)
        return spark.read.parquet(str(tmp_path / output_name)).count()

    assert command("restore", "--data", awkward)["product_history"] == 300
    assert count_defects("before") > 0
    assert command("repair")["versions"] < 300
    assert count_defects("after") == 0
    command("backfill")
    assert [path.rsplit("/", 2)[1:] for path in command("expired")] == [
        ["product_history", "v000001-whole"]
    ]
    with pytest.raises(FileExistsError):
        command("restore", "--data", awkward, "--datasets", "stg_products")


def test_staging_stream_consumes_ingest_stream_output(
    spark, warehouse, command, tmp_path
):
    shop.responses(spark).write.parquet(str(tmp_path / "answers"))
    command("stream", "ingest", "--source", tmp_path / "answers")
    command("stream", "staging")
    assert_same_rows(warehouse.staging.read(), shop.STAGED)


def test_rebuilding_daily_sketch_does_not_double_count(
    spark, warehouse, command, tmp_path
):
    shop.ingest_dumps(warehouse, shop.DUMPS)
    command("sketch", "--days", shop.DAY_1, shop.DAY_2)
    assert command("sketch", "--days", shop.DAY_2, shop.DAY_3) == {"sketches": 8}
    command("report", "approx_distinct_products", "--output", tmp_path / "counts")
    totals_df = (
        spark.read.parquet(str(tmp_path / "counts"))
        .where("week_start IS NULL")
        .drop("week_start")
    )
    assert to_sorted_tuples(totals_df) == [
        ("home", 7, 3),
        ("tech", 6, 3),
        ("toys", 2, 1),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_input_layers_match_function_signature(name):
    report_fn, *layers = REPORTS[name]
    layer_to_param = {
        "feed": "dumps",
        "staging": "products",
        "open_versions": "history",
        "daily_prices": "daily",
    }
    bound = inspect.signature(report_fn).bind(*layers)
    assert list(bound.arguments) == [
        layer_to_param.get(layer, layer) for layer in layers
    ]
