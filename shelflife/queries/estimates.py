"""Approximate and machine learning queries. They have no exact expected result, so tests check error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife.analytics import sketches
from shelflife.models.categories import predict_categories
from shelflife.models.forecast import forecast_mean_prices
from shelflife.models.prices import predict_prices
from shelflife.models.repricing import predict_repricing
from shelflife.models.segments import segment_products
from shelflife.plans.sketching import store_id_sketches
from shelflife.sources.datasets import read_dataset
from shelflife.warehouse import Warehouse


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per category and week, and across all weeks, from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    store_id_sketches(warehouse, read_dataset(spark, data_dir, "raw_products"))
    return sketches.distinct_products_by_week(warehouse.id_sketches.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's median and upper price quantiles per day and category."""
    return sketches.price_quantiles(read_dataset(spark, data_dir, "raw_products"))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ids (heavy hitters) in each day's dump."""
    return sketches.frequent_ids(read_dataset(spark, data_dir, "raw_products"))


def approx_catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of products shared by each pair of dumps."""
    return sketches.catalog_overlap(read_dataset(spark, data_dir, "raw_products"))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged product's category from its text fields."""
    return predict_categories(read_dataset(spark, data_dir, "stg_products"))


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each staged product."""
    return predict_prices(read_dataset(spark, data_dir, "stg_products"))


def predict_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's repricing probability for the feed's last week, alongside the actual outcome."""
    return predict_repricing(read_dataset(spark, data_dir, "raw_products"))


def forecast_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's mean price for the last two weeks from earlier data, alongside the actual values."""
    return forecast_mean_prices(read_dataset(spark, data_dir, "price_daily_agg"))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staged products into six segments by price, rating and review count."""
    return segment_products(read_dataset(spark, data_dir, "stg_products"))
