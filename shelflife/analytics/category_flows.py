"""Product transitions between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, struct, when

from shelflife.functions.clock import month_start
from shelflife.functions.keys import is_distinct_from
from shelflife.operators.markov import project_shares
from shelflife.operators.versions import group_versions_by_key
from shelflife.schemas import PRODUCT
from shelflife.session import checkpoint


def monthly_moves(history: DataFrame) -> DataFrame:
    """Count transitions and distinct products per month and category pair, including transitions to or from null."""
    versions = (
        group_versions_by_key(history, PRODUCT, ["category"])
        .with_previous("before", struct("category"))
        .rows
    )
    moves = versions.where(
        col("before").isNotNull()
        & is_distinct_from(col("before.category"), col("category"))
    )
    return moves.groupBy(
        month_start(col("valid_from")).alias("month_start"),
        col("before.category").alias("from_category"),
        col("category").alias("to_category"),
    ).agg(count("*").alias("moves"), count_distinct("product_id").alias("products"))


def projected_mix(dumps: DataFrame, dumps_ahead: int = 30) -> DataFrame:
    """Return each category's current product share and its Markov chain projection after ``dumps_ahead`` dumps."""
    states = (
        dumps.dropna(subset=["id", "category"])
        .groupBy("id", "dt")
        .agg(F.max("category").alias("source"))
    )
    next_state = lead("source").over(Window.partitionBy("id").orderBy("dt"))
    transitions = checkpoint(
        states.withColumn("target", next_state).groupBy("source", "target").count()
    )
    is_latest = col("target").isNull()
    population = transitions.groupBy(col("source").alias("state")).agg(
        F.sum(when(is_latest, col("count")).otherwise(0)).alias("count")
    )
    return project_shares(
        transitions.where(~is_latest), population, dumps_ahead
    ).withColumnRenamed("state", "category")
