"""Shared helpers for the product models: the train/test split and bag-of-words features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

_HOLDOUT_MODULUS = 5


def split(is_labelled: Column) -> Column:
    """Assign each product to ``train``, ``test`` or ``unlabelled``. Splitting by id keeps it stable across runs."""
    split_name = when(col("product_id") % _HOLDOUT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return when(is_labelled, split_name).otherwise("unlabelled")


def extract_distinct_words(*text_cols: str) -> Column:
    """Return the distinct lowercase words, in any script, across the given columns. Nulls are treated as empty text."""
    return array_distinct(
        regexp_extract_all(
            lower(concat_ws(" ", *text_cols)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )
