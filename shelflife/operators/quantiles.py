"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelflife.operators.ordered import OrderedGroups
from shelflife.session import checkpoint


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles of ``value_col`` per group, with one column for each entry in ``probabilities``.

    Each quantile is the smallest value with at least the given fraction of the group's values at or below it.

    Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This instead counts each
    value and takes a running sum of the counts, range-partitioning hot keys if needed.
    """
    value_counts = checkpoint(
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    cumulative_counts = OrderedGroups.of(
        value_counts, keys, [value_col]
    ).with_running_sum("_so_far", col("_rows"))
    cumulative_counts = cumulative_counts.with_total("_total", col("_rows"))

    def build_quantile(prob: Fraction) -> Column:
        meets_threshold = (
            col("_so_far") * prob.denominator >= col("_total") * prob.numerator
        )
        return F.min(when(meets_threshold, col(value_col)))

    return cumulative_counts.rows.groupBy(*keys).agg(
        *(build_quantile(prob).alias(name) for name, prob in probabilities.items())
    )
