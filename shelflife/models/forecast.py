"""Forecast each category's mean price by fitting a local trend and day-of-week seasonality to the log price.

The weighted least-squares fit has a closed form in a few sums, so all categories are fitted by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
)

from shelflife.analytics.category_prices import get_avg_price_series

_HALF_LIFE_DAYS = 14
# A value is an outlier if its deviation from the rolling median exceeds this multiple of the 90th-percentile deviation.
_OUTLIER_DEVIATIONS = 3
_OUTLIER_NEIGHBOURS = 7


def forecast_mean_prices(
    daily: DataFrame,
    horizon_days: int = 14,
    held_out_days: int = 14,
    min_values: int = 56,
) -> DataFrame:
    """Return ``forecast_price`` for the ``horizon_days`` after a cutoff set ``held_out_days`` before the last date.

    The model is fitted only on observations up to the cutoff, and a category needs at least ``min_values`` of them.
    ``actual_price`` is the held-out value, where available. Set ``held_out_days=0`` to forecast future dates.
    """
    cutoff = daily.agg(date_sub(F.max("agg_date"), held_out_days)).scalar()
    series = get_avg_price_series(daily.where(col("avg_price") > 0)).withColumn(
        "t", datediff("agg_date", cutoff)
    )
    history = series.where(col("t") <= 0).select(
        "category", "t", log("avg_price").alias("y")
    )
    training = history.withColumn(
        "values", count("*").over(Window.partitionBy("category"))
    ).where(col("values") >= min_values)

    t = col("t")
    future_days = _fit(_remove_outliers(training)).withColumn(
        "t", explode(sequence(lit(1), lit(horizon_days)))
    )
    level = coalesce(try_element_at("weekday_levels", pmod(t, 7)), "level")
    # Cap extrapolation so that the trend of a stale series is projected no further than that of an active one.
    extrapolation_days = least(
        t - col("last_t"), lit(horizon_days + _OUTLIER_NEIGHBOURS)
    )
    forecasts = future_days.select(
        "category",
        date_add(cutoff, t).alias("agg_date"),
        exp(level + col("slope") * extrapolation_days).alias("forecast_price"),
    )
    actuals = series.select(
        "category", "agg_date", col("avg_price").alias("actual_price")
    )
    return forecasts.join(actuals, ["category", "agg_date"], "left")


def _remove_outliers(history: DataFrame) -> DataFrame:
    """Drop values that are far from their category's rolling median. Expects one row per category and date.

    A single mistyped price can inflate a small category's daily mean several times over.
    """
    category_window = Window.partitionBy("category")
    rolling_values = sort_array(
        collect_list("y").over(
            category_window.orderBy("t").rowsBetween(
                -_OUTLIER_NEIGHBOURS, _OUTLIER_NEIGHBOURS
            )
        )
    )
    deviations = history.withColumn("nearby", rolling_values).withColumn(
        "deviation", F.abs(col("y") - get("nearby", shiftright(size("nearby"), 1)))
    )
    threshold = _OUTLIER_DEVIATIONS * percentile("deviation", 0.9).over(category_window)
    return (
        deviations.drop("nearby")
        .withColumn("limit", threshold)
        .where(col("deviation") <= col("limit"))
    )


def _fit(history: DataFrame) -> DataFrame:
    """Fit one ``slope`` per category, plus a level for each weekday as of the last observed day, ``last_t``."""
    x, y = col("t") - col("last_t"), col("y")
    weight = greatest(F.pow(2.0, x / _HALF_LIFE_DAYS), lit(1e-9))
    moments = {"x": x, "y": y, "xx": F.pow(x, 2), "xy": x * y}
    weekday_stats = (
        history.withColumn("last_t", F.max("t").over(Window.partitionBy("category")))
        .groupBy("category", "last_t", pmod("t", 7).alias("weekday"))
        .agg(
            F.sum(weight).alias("weight"),
            *(
                (F.sum(weight * value) / F.sum(weight)).alias(name)
                for name, value in moments.items()
            ),
        )
    )
    weight, x, y = col("weight"), col("x"), col("y")
    category_window = Window.partitionBy("category")
    covariance = F.sum(weight * (col("xy") - x * y)).over(category_window)
    # The +1 is a ridge penalty that shrinks the slope toward zero when there are too few recent observations.
    variance = F.sum(weight * (col("xx") - x * x)).over(category_window) + 1
    level = y - col("slope") * x
    return (
        weekday_stats.withColumn("slope", covariance / variance)
        .groupBy("category", "last_t", "slope")
        .agg(
            map_from_entries(collect_list(struct("weekday", level))).alias(
                "weekday_levels"
            ),
            (F.sum(weight * level) / F.sum(weight)).alias("level"),
        )
    )
