"""Price and rating metrics for the category marts, and the time series derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    expr,
    get,
    grouping_id,
    lag,
    least,
    lit,
    log,
    max_by,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from shelflife.functions.clock import month_start
from shelflife.functions.rounding import round_half_even, round_half_up
from shelflife.operators.calendar import get_adjacent_dates
from shelflife.operators.conform import UNSIGNED_32
from shelflife.operators.intervals import (
    BLOCK_KEYS,
    explode_covering_blocks,
    numbers_in_block,
)


def _price_aggregates(round_fn: Callable[[Column], Column]) -> list[Column]:
    """Build the mart aggregates, with no filtering or validation. The mean rating is not weighted by review count."""
    return [
        count("*").alias("product_count"),
        round_fn(avg("price")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        round_fn(avg("rating_rate")).alias("avg_rating"),
    ]


def daily_prices(products: DataFrame, agg_date: Column) -> DataFrame:
    """Aggregate products by category for the daily table. Means are rounded half up (away from zero)."""
    return products.groupBy("category", agg_date.alias("agg_date")).agg(
        *_price_aggregates(round_half_up)
    )


def summarize_categories(products: DataFrame) -> DataFrame:
    """Aggregate products for the category summary. Means are rounded half to even."""
    total_ratings = F.sum("rating_count").alias("total_ratings")
    return products.groupBy("category").agg(
        *_price_aggregates(round_half_even), total_ratings
    )


def partial_price_aggregates() -> list[Column]:
    """Build partial aggregates that :func:`merge_partial_aggregates` can combine across groups of products."""
    return [
        count("*").alias("products"),
        *(F.sum(name).alias(f"{name}_sum") for name in ("price", "rating_rate")),
        *(count(name).alias(f"{name}_values") for name in ("price", "rating_rate")),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def merge_partial_aggregates(round_fn: Callable[[Column], Column]) -> list[Column]:
    """Build the expressions that merge :func:`partial_price_aggregates` into the final mart metrics."""

    def mean(name: str) -> Column:
        return round_fn(try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_values")))

    return [
        F.sum("products").alias("product_count"),
        mean("price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        mean("rating_rate").alias("avg_rating"),
    ]


def aggregate_prices_over_intervals(intervals: DataFrame, horizon: Column) -> DataFrame:
    """Compute the :func:`daily_prices` metrics per category and integer ``step`` below ``horizon``.

    Each row covers the steps in ``[first, end)``; a null ``end`` is open-ended. Rows are pre-aggregated by interval and
    then by block of steps. Only the blocks, about two per step, are exploded into steps, so the cost of the expansion
    does not depend on the number of products or the length of their price intervals.
    """
    per_interval = intervals.groupBy("category", "first", "end").agg(
        *partial_price_aggregates()
    )
    min_max_fns = {"min_price": F.min, "max_price": F.max}
    merge_exprs = [
        min_max_fns.get(name, F.sum)(name).alias(name)
        for name in per_interval.columns[3:]
    ]
    bounded = per_interval.withColumn("end", least("end", horizon))
    per_block = (
        explode_covering_blocks(bounded, "first", "end")
        .groupBy("category", *BLOCK_KEYS)
        .agg(*merge_exprs)
    )
    per_step = per_block.withColumn("step", explode(numbers_in_block())).groupBy(
        "category", "step"
    )
    return per_step.agg(*merge_partial_aggregates(round_half_up))


def daily_prices_from_history(history: DataFrame) -> DataFrame:
    """Reconstruct the daily metrics as of noon for each day from the earliest to the latest ``valid_from``."""

    def to_snapshot_day(col_name: str) -> Column:
        return unix_date(
            (col(col_name) + expr("INTERVAL '11:59:59.999999' HOUR TO SECOND")).cast(
                "date"
            )
        )

    intervals = history.withColumns(
        {"first": to_snapshot_day("valid_from"), "end": to_snapshot_day("valid_to")}
    )
    horizon = history.agg(unix_date(F.max("valid_from").cast("date")) + 1).scalar()
    per_day = aggregate_prices_over_intervals(intervals, horizon)
    return per_day.withColumn("step", date_from_unix_date("step")).withColumnRenamed(
        "step", "agg_date"
    )


def get_avg_price_series(daily: DataFrame) -> DataFrame:
    """Return one ``avg_price`` per non-null category and ``agg_date``, taking the maximum among duplicates."""
    non_null = daily.dropna(subset=["category", "avg_price"])
    return non_null.groupBy("category", "agg_date").agg(
        F.max("avg_price").alias("avg_price")
    )


def price_trend(daily: DataFrame) -> DataFrame:
    """Compute the 7-calendar-day moving average and week-over-week ratio of ``avg_price``. Gaps are not filled."""
    date_window = Window.partitionBy("category").orderBy(unix_date("agg_date"))
    trailing_7d_window = date_window.rangeBetween(-6, 0)
    week_ago_window = date_window.rangeBetween(-7, -7)
    return get_avg_price_series(daily).withColumns(
        {
            "avg_7d": avg("avg_price").over(trailing_7d_window),
            "days_7d": count("*").over(trailing_7d_window).cast("int"),
            "week_ratio": try_divide(
                "avg_price", F.max("avg_price").over(week_ago_window)
            ),
        }
    )


def month_rollup(daily: DataFrame) -> DataFrame:
    """Roll up prices at the category-month, category, month and total grains, weighting means by product count."""
    grains = array(*map(lit, ("category_month", "category", "month", "total")))
    weight = when(col("avg_price").isNotNull(), col("product_count"))
    with_month = daily.dropna(subset="category").withColumn(
        "month_start", month_start(col("agg_date"))
    )
    rolled_up = with_month.cube("category", "month_start").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("product_count").alias("product_days"),
        try_divide(F.sum(col("avg_price") * weight), F.sum(weight)).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return rolled_up.select(
        "grain",
        "category",
        "month_start",
        "product_days",
        "avg_price",
        "min_price",
        "max_price",
    )


def price_index(dumps: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per category, starting at 100.

    Each link compares only products priced in the category in two consecutive dumps, so products entering or leaving
    the category do not affect the index.
    """
    priced = dumps.dropna(subset=["id", "category"]).where(col("price") > 0)
    log_prices = priced.groupBy("id", "category", "dt").agg(
        log(F.max("price")).alias("log_price")
    )
    product_window = Window.partitionBy("id", "category").orderBy("dt")
    is_matched = lag("dt").over(product_window) == col("previous_day")
    links = (
        log_prices.join(get_adjacent_dates(dumps), "dt")
        .withColumn(
            "log_ratio",
            when(is_matched, col("log_price") - lag("log_price").over(product_window)),
        )
        .groupBy("category", "dt")
        .agg(
            count("log_ratio").alias("matched_products"),
            zeroifnull(avg("log_ratio")).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(Window.partitionBy("category").orderBy("dt"))
    return links.withColumns(
        {"daily_link": exp("log_link"), "price_index": 100 * exp(log_index)}
    ).drop("log_link")


def weighted_ratings(products: DataFrame) -> DataFrame:
    """Return each category's mean rating, review-weighted rating and most reviewed product, using valid ratings."""
    rating = col("rating_rate")
    review_count = col("rating_count")
    rated = products.dropna(subset="product_id").where(
        rating.between(0, 5) & review_count.between(1, UNSIGNED_32[1])
    )
    # Pack the review count and id into one numeric key, because ordering by a struct would make Spark sort the input.
    rank_key = review_count.cast("decimal(10,0)") * expr(f"{2**64}BD") - col(
        "product_id"
    )
    return rated.groupBy("category").agg(
        count("*").alias("rated_products"),
        F.sum(review_count).alias("total_ratings"),
        avg(rating).alias("plain_rating"),
        (F.sum(rating * review_count) / F.sum(review_count)).alias("weighted_rating"),
        max_by("product_id", rank_key).alias("top_product_id"),
    )
