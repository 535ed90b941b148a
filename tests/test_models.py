"""Tests for model performance on held-out data, data leakage and degenerate training inputs."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    exp,
    format_string,
    lit,
    pmod,
    when,
)

from shelflife import schemas
from shelflife.models.categories import predict_categories
from shelflife.models.forecast import forecast_mean_prices
from shelflife.models.prices import predict_prices
from shelflife.models.repricing import predict_repricing
from shelflife.models.segments import segment_products
from shelflife.operators.projection import project_to_schema
from shelflife.queries import estimates
from shelflife.sources.datasets import read_dataset
from tests.support import assert_same_rows, make_df, to_sorted_tuples


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root) -> str:
    return str(data_root / request.param)


def table(df):
    return df.toArrow().to_pandas()


def test_category_model_meets_holdout_accuracy_threshold(spark, sample):
    predictions = table(estimates.predict_category(spark, sample))
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert (
        predictions.product_id.is_unique
        and predictions.predicted_category.isin(train.category).all()
    )
    assert (test.predicted_category == test.category).mean() >= 0.6


def test_price_model_beats_median_baseline(spark, sample):
    predictions = table(estimates.predict_price(spark, sample))
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert (
        np.isfinite(predictions.predicted_price).all()
        and (predictions.predicted_price > 0).all()
    )
    model_and_baseline = (test.predicted_price, train.price.median())
    model_error, baseline_error = (
        np.log(y_pred / test.price).abs().mean() for y_pred in model_and_baseline
    )
    assert model_error <= 0.75 * baseline_error


def test_models_handle_high_cardinality_categories(spark):
    category_id = (col("id") / 5).cast("long")
    products_df = spark.range(30_000).select(
        col("id").alias("product_id"),
        format_string("a fine thing%d with serial%d", category_id, "id").alias("title"),
        exp(pmod(F.hash(category_id), lit(600)) / 100).alias("price"),
        format_string("category %d", category_id).alias("category"),
    )
    products_df = project_to_schema(products_df, schemas.STAGING)
    categories = table(predict_categories(products_df).where("split = 'test'"))
    assert (
        len(categories) == 6000
        and (categories.predicted_category == categories.category).all()
    )
    prices = table(predict_prices(products_df).where("split = 'test'"))
    model_and_baseline = (prices.predicted_price, prices.price.median())
    model_error, baseline_error = (
        np.log(y_pred / prices.price).abs().mean() for y_pred in model_and_baseline
    )
    assert model_error <= 0.25 * baseline_error


def test_category_model_learns_combinations_of_shared_tokens(spark):
    category_id = (col("id") / 5).cast("long")
    products_df = spark.range(60 * 55 * 5).select(
        col("id").alias("product_id"),
        format_string(
            "a brand%d type%d", category_id % 60, (category_id / 60).cast("long")
        ).alias("title"),
        format_string("category %d", category_id).alias("category"),
    )
    predictions = table(
        predict_categories(project_to_schema(products_df, schemas.STAGING)).where(
            "split = 'test'"
        )
    )
    assert (
        len(predictions) == 60 * 55
        and (predictions.predicted_category == predictions.category).all()
    )


def test_predicted_category_matches_brute_force_scoring(spark):
    rng = np.random.default_rng(3)
    has_token = rng.random((400, 30)) < np.geomspace(0.9, 0.01, 30)
    labels = np.minimum(rng.geometric(0.3, 400), 9) - 1
    is_train = np.arange(400) % 5 != 0
    counts = np.array(
        [has_token[is_train & (labels == label)].sum(axis=0) for label in range(9)]
    )
    complement_probs = 1 - counts.sum(axis=1, keepdims=True) / (
        counts.sum() + 3
    ), 1 - counts / (counts.sum(axis=0) + 3)
    weights = np.subtract(
        *(np.trunc(np.log(prob) * 1e6) for prob in complement_probs)
    ) * counts.any(axis=0)
    has_informative_token = (has_token & (weights > 0).any(axis=0)).any(axis=1)
    expected = np.where(
        has_informative_token,
        (has_token @ weights.T).argmax(axis=1),
        np.bincount(labels[is_train]).argmax(),
    )
    titles = [
        " ".join(f"word{token_id}" for token_id in np.flatnonzero(row))
        for row in has_token
    ]
    rows = [
        {"product_id": n, "title": title, "category": str(labels[n])}
        for n, title in enumerate(titles)
    ]
    actual_df = predict_categories(make_df(spark, rows, schemas.STAGING)).select(
        "product_id", "predicted_category"
    )
    assert to_sorted_tuples(actual_df) == list(enumerate(map(str, expected)))


def test_repricing_model_meets_auc_threshold(spark, sample):
    predictions = table(estimates.predict_price_change(spark, sample))
    assert predictions.id.is_unique and predictions.probability.between(0, 1).all()
    ranks = predictions.probability.rank()
    repriced = predictions.repriced
    auc = (ranks[repriced].mean() - (repriced.sum() + 1) / 2) / (~repriced).sum()
    assert auc >= 0.57


def test_forecast_beats_last_value_baseline(spark, sample):
    forecast = table(estimates.forecast_category_prices(spark, sample))
    assert (forecast.groupby("category").size() == 14).all() and (
        forecast.forecast_price > 0
    ).all()
    history = table(
        read_dataset(spark, sample, "price_daily_agg").where("avg_price > 0")
    )
    history = history[history.agg_date < forecast.agg_date.min()].sort_values(
        ["agg_date", "avg_price"]
    )
    baseline = forecast.category.map(history.groupby("category").avg_price.last())
    model_error, baseline_error = (
        (y_pred / forecast.actual_price - 1).abs().mean()
        for y_pred in (forecast.forecast_price, baseline)
    )
    assert model_error <= 0.9 * baseline_error


def test_segments_are_compact_and_products_are_assigned_to_nearest_centroid(
    spark, sample
):
    products_df = read_dataset(spark, sample, "stg_products")
    segments = table(segment_products(products_df).join(products_df, "product_id"))
    features = np.column_stack(
        [np.log(segments.price), segments.rating_rate, np.log1p(segments.rating_count)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        segments.squared_distance, distances[np.arange(len(segments)), segments.segment]
    )
    assert (
        segments.squared_distance.mean() <= 1.5
        and (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    )


@pytest.mark.parametrize(
    ("predict", "label", "other"),
    [(predict_categories, "category", "unheard of"), (predict_prices, "price", 777.0)],
)
def test_holdout_labels_do_not_leak_into_product_models(
    spark, awkward, predict, label, other
):
    products_df = read_dataset(spark, str(awkward), "stg_products")
    altered_df = products_df.withColumn(
        label, when(col("product_id") % 5 == 0, other).otherwise(col(label))
    )
    expected, actual = (
        dict(to_sorted_tuples(predict(df).drop("split", label)))
        for df in (products_df, altered_df)
    )
    assert len(expected) == 26 and None not in expected.values()
    assert expected == pytest.approx(actual)


def test_holdout_week_does_not_leak_into_repricing_model(spark, data_root):
    dumps_df = read_dataset(spark, str(data_root / "sf0.001"), "raw_products")
    is_last_week = col("dt") > dumps_df.agg(date_sub(F.max("dt"), 7)).first()[0]
    altered_df = dumps_df.withColumn(
        "price", when(is_last_week, dayofmonth("dt")).otherwise(col("price"))
    )
    expected, actual = (
        dict(to_sorted_tuples(predict_repricing(df).drop("repriced")))
        for df in (dumps_df, altered_df)
    )
    assert expected == pytest.approx(actual)


def test_repricing_model_ranks_by_past_changes_when_training_data_is_insufficient(
    spark,
):
    prices = {
        1: [1.0, 2.0, 3.0, 3.0],
        2: [1.0, 1.0, 1.0, 9.0],
        3: [None, None, None, 1.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    days = [date(2026, 1, day) for day in (1, 2, 3, 10)]
    rows = [
        {"id": key, "dt": day, "price": price}
        for key in prices
        for day, price in zip(days, prices[key])
    ]
    volatile, stable = to_sorted_tuples(
        predict_repricing(make_df(spark, rows, schemas.FEED))
    )
    assert 1 > volatile[1] > stable[1] > 0 and (volatile[2], stable[2]) == (False, True)


def test_forecast_fits_trend_and_weekly_seasonality_ignoring_outlier_and_holdout(spark):
    def get_expected_price(day: int) -> float:
        return 50 * math.exp(0.002 * day) * (1.1 if day % 7 == 5 else 1)

    start = date(2026, 1, 1)
    prices = (
        {day: get_expected_price(day) for day in range(70) if day != 30}
        | {65: 5000.0}
        | dict.fromkeys(range(71, 84), 1.0)
    )
    rows = [
        {"category": "long", "agg_date": start + timedelta(day), "avg_price": y}
        for day, y in prices.items()
    ]
    rows += [row | {"category": name} for row in rows[:55] for name in ("short", None)]
    forecast = to_sorted_tuples(
        forecast_mean_prices(make_df(spark, rows, schemas.DAILY_PRICES))
    )
    assert [row[:2] for row in forecast] == [
        ("long", start + timedelta(day)) for day in range(70, 84)
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        [get_expected_price(day) for day in range(70, 84)], rel=0.01
    )
    assert [row[3] for row in forecast] == [None, *[1.0] * 13]


def test_models_predict_null_with_no_labels_and_constant_with_one_label(spark):
    non_train_rows = [
        {"product_id": 2, "category": "", "price": 0.0},
        {"product_id": 5, "category": "b", "price": 9.0},
    ]
    for train_rows, category, price in ([], None, None), (
        [{"product_id": 1, "category": "a", "price": 3.0}],
        "a",
        3.0,
    ):
        products_df = make_df(spark, non_train_rows + train_rows, schemas.STAGING)
        categories_df = predict_categories(products_df)
        prices_df = predict_prices(products_df)
        assert to_sorted_tuples(categories_df.where("product_id = 2")) == [
            (2, "unlabelled", "", category)
        ]
        assert to_sorted_tuples(prices_df.where("product_id = 5")) == [
            (5, "test", 9.0, price)
        ]


def test_segmentation_groups_identical_products_and_excludes_invalid_rows(spark):
    defaults = {"price": 0.1, "rating_rate": 5.0, "rating_count": 0}
    overrides = [
        {},
        {},
        {},
        {"price": 0.0},
        {"rating_rate": 5.1},
        {"rating_count": None},
        {"product_id": None},
    ]
    products_df = make_df(
        spark,
        [
            defaults | {"product_id": n} | override
            for n, override in enumerate(overrides)
        ],
        schemas.STAGING,
    )
    assert_same_rows(
        segment_products(products_df), [(product_id, 0, 0.0) for product_id in range(3)]
    )
