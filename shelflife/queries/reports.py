"""Reports on prices, ratings and categories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelflife.analytics import category_flows, category_prices, product_prices
from shelflife.sources.datasets import read_dataset


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily mean price, seven-day moving average and week-over-week ratio."""
    return category_prices.price_trend(read_dataset(spark, data_dir, "price_daily_agg"))


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily prices by month, with subtotals and a grand total."""
    return category_prices.month_rollup(
        read_dataset(spark, data_dir, "price_daily_agg")
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index per category."""
    return category_prices.price_index(read_dataset(spark, data_dir, "raw_products"))


def weighted_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's review-weighted rating, unweighted mean rating and most reviewed product."""
    return category_prices.weighted_ratings(
        read_dataset(spark, data_dir, "stg_products")
    )


def category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product category transitions by month, source category and target category."""
    return category_flows.monthly_moves(
        read_dataset(spark, data_dir, "product_history")
    )


def category_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's catalogue share, both current and projected 30 dumps ahead at observed transition rates."""
    return category_flows.projected_mix(read_dataset(spark, data_dir, "raw_products"))


def time_weighted_prices(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Compute each product's monthly mean price, weighted by how long each price was in effect."""
    return product_prices.time_weighted_prices(
        read_dataset(spark, data_dir, "product_history"), until
    )


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest individual price changes in each category."""
    return product_prices.top_movers(read_dataset(spark, data_dir, "product_history"))


def price_cut_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each price cut went below the product's lowest price in the previous 30 days."""
    return product_prices.checked_price_cuts(
        read_dataset(spark, data_dir, "product_history")
    )


def temporary_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price cuts where the next price change restored the original price."""
    return product_prices.temporary_discounts(
        read_dataset(spark, data_dir, "product_history")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged prices that are outliers within their category and could distort its mean."""
    return product_prices.price_outliers(read_dataset(spark, data_dir, "stg_products"))


def price_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long prices stay in effect in each category."""
    return product_prices.price_lifetimes(
        read_dataset(spark, data_dir, "product_history")
    )
