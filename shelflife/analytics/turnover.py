"""Catalogue churn: product additions, removals and relistings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from shelflife.functions.keys import is_distinct_from
from shelflife.operators.calendar import get_adjacent_dates
from shelflife.operators.components import (
    edges_from_shared_values,
    find_connected_components,
)
from shelflife.operators.skew import lookup_join
from shelflife.session import materialize


def daily_differences(dumps: DataFrame) -> DataFrame:
    """Detect products that were ``added``, ``removed``, ``returned`` or ``repriced`` between consecutive dumps.

    All four change types come from a per-product window, which avoids a self-join between dumps.
    """
    prices = (
        dumps.dropna(subset="id").groupBy("id", "dt").agg(F.max("price").alias("price"))
    )
    product_window = Window.partitionBy("id").orderBy("dt")
    observations = prices.withColumns(
        {
            "seen_before": lag("dt").over(product_window),
            "seen_next": lead("dt").over(product_window),
            "price_before": lag("price").over(product_window),
        }
    ).join(get_adjacent_dates(dumps), "dt")

    def build_change(
        date_col: str, change_type: Column, old: Column, new: Column
    ) -> Column:
        fields = {
            "dt": col(date_col),
            "id": col("id"),
            "change_type": change_type,
            "old_price": old,
            "new_price": new,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    price = col("price")
    in_previous_dump = col("seen_before").eqNullSafe(col("previous_day"))
    upsert_type = (
        when(col("previous_day").isNull(), None)
        .when(col("seen_before").isNull(), "added")
        .when(~in_previous_dump, "returned")
        .when(is_distinct_from(col("price_before"), price), "repriced")
    )
    removal_type = when(is_distinct_from(col("seen_next"), col("next_day")), "removed")
    changes = array(
        build_change(
            "dt", upsert_type, when(in_previous_dump, col("price_before")), price
        ),
        build_change("next_day", removal_type, price, lit(None)),
    )
    return observations.select(inline(changes)).where(col("change_type").isNotNull())


def stale_products(
    products: DataFrame, dumps: DataFrame, min_days_unseen: int = 7
) -> DataFrame:
    """Return staged products no longer in the feed. They are never deleted, so every mart still includes them."""
    last_dump_dates = dumps.groupBy(col("id").alias("product_id")).agg(
        F.max("dt").alias("last_dump")
    )
    last_seen = greatest(col("stg_updated_at").cast("date"), "last_dump")
    days_unseen = datediff(dumps.agg(F.max("dt")).scalar(), last_seen)
    return (
        products.dropna(subset="product_id")
        .join(last_dump_dates, "product_id", "left")
        .select(
            "product_id",
            "category",
            "price",
            last_seen.alias("last_seen"),
            days_unseen.alias("days_unseen"),
        )
        .where(col("days_unseen") >= min_days_unseen)
    )


def relisted_groups(
    dumps: DataFrame, linked_by: tuple[str, ...] = ("title", "image")
) -> DataFrame:
    """Label each id with the minimum id and size of its connected component, linking on shared ``linked_by`` values."""
    listings = dumps.dropna(subset="id").select("id", *linked_by).distinct()
    match_keys = materialize(
        listings.select(
            "id", posexplode(array(*linked_by)).alias("field", "mark")
        ).distinct()
    )
    edges = edges_from_shared_values(
        match_keys.where(col("mark") != ""), "id", ["field", "mark"]
    )
    components = find_connected_components(edges).toDF("id", "group_id")

    sizes = components.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = lookup_join(components, sizes, ["group_id"]).unionByName(
        sizes.withColumn("id", col("group_id"))
    )
    grouped = match_keys.select("id").distinct().join(members, "id", "left")
    return grouped.withColumn("group_id", coalesce("group_id", "id")).fillna(
        {"group_size": 1}
    )
