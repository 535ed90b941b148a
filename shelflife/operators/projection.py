"""Column projection, casting and load timestamps."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from shelflife.functions.casts import lenient_cast
from shelflife.functions.clock import run_timestamp
from shelflife.functions.keys import all_of, quoted


def project_to_schema(
    df: DataFrame,
    target_schema: StructType,
    aliases: Mapping[str, str] | None = None,
    count_failures_as: str | None = None,
) -> DataFrame:
    """Select the columns of ``target_schema`` and cast them leniently to its types.

    ``aliases`` maps target column names to fallback source names. A column missing under both names is null.
    ``count_failures_as`` adds a column with the number of failed casts in each row.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if not count_failures_as and all(
        source_types.get(field.name) == field.dataType for field in target_schema
    ):
        return df.to(target_schema)
    source_names = {
        field.name: (
            field.name
            if field.name in source_types
            else (aliases or {}).get(field.name)
        )
        for field in target_schema
    }
    columns, failure_flags = [], []
    for field in target_schema:
        if source_names[field.name] not in source_types:
            columns.append(lit(None).cast(field.dataType).alias(field.name))
            continue
        source_value = col(quoted(source_names[field.name]))
        source_type = source_types[source_names[field.name]]
        cast_value = lenient_cast(source_value, source_type, field.dataType)
        columns.append(cast_value.alias(field.name))
        if source_type != field.dataType:
            failure_flags.append(
                cast_value.isNull().cast("int") - source_value.isNull().cast("int")
            )
    if count_failures_as:
        columns.append(
            reduce(operator.add, failure_flags, lit(0)).alias(count_failures_as)
        )
    return df.select(*columns)


def count_cast_failures(
    df: DataFrame, target_schema: StructType, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``occurrences`` of each ``value`` that fails a lenient cast to ``target_schema``, per column and ``by``."""
    failure_exprs = []
    for field in target_schema:
        source_value = col(quoted(field.name))
        casts_to_null = lenient_cast(
            source_value, df.schema[field.name].dataType, field.dataType
        ).isNull()
        failure_exprs.append(
            when(casts_to_null, source_value.cast("string")).alias(field.name)
        )
    failures = (
        df.select(*by, *failure_exprs)
        .unpivot(list(by), None, "column_name", "value")
        .dropna(subset="value")
    )
    return failures.groupBy(*by, "column_name", "value").agg(
        count("*").alias("occurrences")
    )


def with_load_timestamp(
    df: DataFrame, column: str, as_of: datetime | date | None = None
) -> DataFrame:
    """Add the same load timestamp to every row."""
    return df.withColumn(column, run_timestamp(as_of))


def lookup(
    df: DataFrame, key: Mapping[str, object], columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Select ``columns`` from the rows matching ``key``. The filter is pushed down to the scan."""
    return df.where(
        all_of(col(name) == lit(value) for name, value in key.items())
    ).select(*columns)
