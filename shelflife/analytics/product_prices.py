"""Product-level price analytics."""

from __future__ import annotations

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    product,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from shelflife.functions.clock import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    to_micros,
    start_of_day,
    month_start,
    run_timestamp,
    interval_to_seconds,
)
from shelflife.functions.keys import is_distinct_from
from shelflife.operators.asof import join_as_of
from shelflife.operators.ordered import OrderedGroups
from shelflife.operators.quantiles import exact_quantiles
from shelflife.operators.skew import lookup_join
from shelflife.operators.versions import group_versions_by_key
from shelflife.schemas import PRODUCT
from shelflife.session import materialize

_LOOKBACK_MICROS = 30 * MICROS_PER_DAY


def _with_previous_price(history: DataFrame, *columns: str) -> OrderedGroups:
    return group_versions_by_key(history, PRODUCT, ["price", *columns]).with_previous(
        "old_price", col("price")
    )


def join_edits_to_versions(edits: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each price edit to the product version valid at ``requested_at``, if any."""
    matched = join_as_of(
        edits,
        history,
        PRODUCT.keys,
        event_id="edit_id",
        event_time="requested_at",
        columns=["category", "price"],
    )
    return matched.select(
        "edit_id",
        "product_id",
        "requested_at",
        "new_price",
        "version.scd_id",
        "version.category",
        col("version.price").alias("old_price"),
        try_divide("new_price", "version.price").alias("price_ratio"),
    )


def time_weighted_prices(
    history: DataFrame, until: datetime | date | None = None
) -> DataFrame:
    """Compute each product's time-weighted average price per month, up to ``until`` (default: now)."""
    start = col("valid_from")
    end = least("valid_to", run_timestamp(until))
    month = col("month_start")
    month_diff = (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
    overlap = least(end, start_of_day(add_months(month, 1))) - greatest(
        start, start_of_day(month)
    )
    monthly_intervals = (
        history.dropna(subset=["product_id", "price"])
        .where(start < end)
        .withColumn("months_in", explode(sequence(lit(0), month_diff)))
        .withColumn("month_start", add_months(month_start(start), col("months_in")))
        .where(start_of_day(month) < end)
        .withColumn("seconds", interval_to_seconds(overlap).cast("double"))
    )
    return monthly_intervals.groupBy("product_id", "month_start").agg(
        (F.sum("seconds") / SECONDS_PER_DAY).alias("covered_days"),
        (F.sum(col("price") * col("seconds")) / F.sum("seconds")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def top_movers(history: DataFrame, places: int = 10) -> DataFrame:
    """Return the largest relative price changes per category, in either direction. Both prices must be positive."""
    old, new = col("old_price"), col("price")
    changes = _with_previous_price(history, "category").rows.where(
        (old > 0) & (new > 0) & (old != new)
    )
    # Filtering on the row number lets each task keep only its local top N before the shuffle by category.
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("factor"), "scd_id")
    )
    ranked = changes.withColumn(
        "factor", greatest(old, new) / least(old, new)
    ).withColumn("place", rank)
    return ranked.where(col("place") <= places).select(
        "category",
        "place",
        "scd_id",
        "product_id",
        col("valid_from").alias("changed_at"),
        "old_price",
        new.alias("new_price"),
        "factor",
    )


def checked_price_cuts(history: DataFrame) -> DataFrame:
    """Return each price cut with the product's lowest price over the previous 30 days, and flag new lows.

    Spark rescans the whole frame for every row of a sliding minimum. To avoid this, time is split into 30-day blocks.
    Each window is then a suffix of one block plus a prefix of the next: one backward and one forward running minimum.
    """
    versions = _with_previous_price(history)
    blocks = versions.regrouped(
        _assign_lookback_blocks,
        ["forward", "block"],
        ["position", "is_ending", "scd_id"],
    )
    cuts_with_min = (
        blocks.with_running_min("lowest", col("ended_price"))
        .rows.where(col("cut").isNotNull())
        .select("product_id", "scd_id", "cut.*", "lowest")
        .groupBy("scd_id", "product_id", "cut_at", "old_price", "new_price")
        .agg(F.min("lowest").alias("lowest_30d"))
    )
    return cuts_with_min.withColumn("is_new_low", col("new_price") < col("lowest_30d"))


def _assign_lookback_blocks(versions: DataFrame) -> DataFrame:
    """Assign price-end events and price-cut lookups to the time blocks used by :func:`checked_price_cuts`."""
    price = col("price")
    old_price = col("old_price")
    changed_at = col("at")
    cut = struct(
        col("valid_from").alias("cut_at"), "old_price", price.alias("new_price")
    )
    # Each row marks the time at which the previous version's price ends.
    end_events = versions.where(old_price > 0).withColumns(
        {
            "at": to_micros(col("valid_from")),
            "cut": when((price > 0) & (price < old_price), cut),
        }
    )

    def build_entry(
        forward: bool, event_time: Column, ended_price: Column, price_cut: Column
    ) -> Column:
        return struct(
            lit(forward).alias("forward"),
            (event_time - event_time % _LOOKBACK_MICROS).alias("block"),
            (event_time if forward else -event_time).alias("position"),
            ended_price.alias("ended_price"),
            price_cut.alias("cut"),
        )

    entries = array(
        build_entry(True, changed_at, old_price, col("cut")),
        build_entry(False, changed_at, old_price, lit(None)),
        build_entry(False, changed_at - _LOOKBACK_MICROS, lit(None), col("cut")),
    )
    # A price that ends exactly at the window start is excluded, so lookups sort before price-end events on ties.
    return (
        end_events.select("product_id", "scd_id", inline(entries))
        .withColumn("is_ending", col("ended_price").isNotNull())
        .where(col("is_ending") | col("cut").isNotNull())
    )


def price_outliers(products: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Return prices more than ``spreads`` interquartile ranges below their category's exact Q1 or above its Q3."""
    # Wrap the category in a struct to make the join null-safe.
    join_key = struct("category").alias("group")
    priced = products.dropna(subset=["product_id", "price"]).select(
        "product_id", "category", "price", join_key
    )
    quartiles = exact_quantiles(
        priced, ["category"], "price", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    with_quartiles = lookup_join(
        priced, materialize(quartiles.select(join_key, "q1", "q3")), ["group"]
    ).drop("group")
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    side = when(price < q1 - spreads * (q3 - q1), "low").when(
        price > q3 + spreads * (q3 - q1), "high"
    )
    return with_quartiles.withColumn("side", side).where(col("side").isNotNull())


def price_lifetimes(history: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of price durations, in days, for each category.

    A product's latest price is right-censored: it remains at risk until the latest change across all products.
    """
    price = struct("price")
    start_date = col("valid_from").cast("date")
    censor_date = history.dropna(subset="product_id").agg(F.max(start_date)).scalar()
    price_intervals = (
        group_versions_by_key(history, PRODUCT, ["price", "category"])
        .with_previous("previous", price)
        .where(is_distinct_from(col("previous"), price))
        .with_next("ended_on", start_date)
        .rows.where(col("price").isNotNull())
        .withColumn(
            "length_days", datediff(coalesce("ended_on", censor_date), start_date)
        )
    )
    duration_counts = price_intervals.groupBy("category", "length_days").agg(
        count("*").alias("spells"), count("ended_on").alias("ended")
    )
    # After aggregation, each category's window partition has only one row per duration in days.
    category_window = Window.partitionBy("category")
    at_risk = F.sum("spells").over(category_window.orderBy(desc("length_days")))
    survival = product(1 - col("ended") / col("at_risk")).over(
        category_window.orderBy("length_days")
    )
    event_counts = duration_counts.withColumn("at_risk", at_risk).where(
        col("ended") > 0
    )
    return event_counts.select(
        "category", "length_days", "at_risk", "ended", survival.alias("survival")
    )


def temporary_discounts(history: DataFrame) -> DataFrame:
    """Return price cuts reverted by the next price change, with their discount rate and start and end times."""
    price = col("price")
    regular_price = col("old_price")
    changes = _with_previous_price(history).where(
        is_distinct_from(regular_price, price)
    )
    with_next_price = changes.with_next("next", struct("price", "valid_from")).rows
    return with_next_price.where(
        (price > 0) & (price < regular_price) & (col("next.price") == regular_price)
    ).select(
        "scd_id",
        "product_id",
        col("valid_from").alias("started_at"),
        col("next.valid_from").alias("ended_at"),
        regular_price.alias("regular_price"),
        price.alias("sale_price"),
        (1 - price / regular_price).alias("discount"),
    )
