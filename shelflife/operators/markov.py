"""Markov chain projection of a population's state distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from shelflife.session import materialize

_CHECKPOINT_INTERVAL = 5


def project_shares(
    transitions: DataFrame, population: DataFrame, steps: int
) -> DataFrame:
    """Return each ``state`` with its ``current_share`` and expected ``projected_share`` after ``steps`` transitions.

    ``transitions`` has the observed ``count`` per ``source`` and ``target``; states with no outgoing transitions are
    absorbing. ``population`` has a ``count``, possibly 0, for every ``state``. Each step is a join and an aggregation.
    """
    outgoing_totals = transitions.groupBy("source").agg(F.sum("count").alias("outflow"))
    probabilities = transitions.join(outgoing_totals, "source").select(
        col("source").alias("state"),
        "target",
        (col("count") / col("outflow")).alias("chance"),
    )
    share = try_divide("count", population.agg(F.sum("count")).scalar())
    transition_matrix = materialize(
        population.select("state", share.alias("current_share"))
        .join(probabilities, "state", "left")
        .withColumns(
            {
                "target": coalesce("target", "state"),
                "chance": coalesce("chance", lit(1.0)),
            }
        )
    )
    current_shares = transition_matrix.select("state", "current_share").distinct()
    shares = current_shares.withColumnRenamed("current_share", "share")
    for step in range(1, steps + 1):
        next_share = F.sum(col("share") * col("chance")).alias("share")
        shares = (
            transition_matrix.join(shares, "state")
            .groupBy("target")
            .agg(next_share)
            .withColumnRenamed("target", "state")
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            shares = materialize(shares)
    projected_share = coalesce("share", lit(0.0)).alias("projected_share")
    return current_shares.join(shares, "state", "left").select(
        "state", "current_share", projected_share
    )
