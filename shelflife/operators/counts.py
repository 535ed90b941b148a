"""Row count metrics collected without an extra scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count


def observe_counts(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe the row count (``rows``) and ``metrics``, available from ``observation.get`` after the first action.

    Call this immediately before a write: only the final stage is counted exactly once when tasks are retried.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, count("*").alias("rows"), *metric_exprs),
        observation,
    )
