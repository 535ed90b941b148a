"""Ordered window functions that stay parallel on skewed keys.

A standard window sends all rows of a key to one task, so :class:`OrderedGroups` uses one only for non-hot keys. Hot
keys are range-partitioned into consecutive slices. The window runs within each slice, and one summary row per slice
carries state across slice boundaries. Results do not depend on where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from shelflife.functions.keys import null_safe_join_condition
from shelflife.operators import skew
from shelflife.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which should have no ties within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _ordinary: DataFrame
    _sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df``, eagerly detecting hot keys and materializing their rows. Select the needed columns first."""
        is_hot = skew.hot_keys(df, keys)
        if is_hot is None:
            return cls(tuple(keys), tuple(order), df)
        return cls(
            tuple(keys),
            tuple(order),
            df.where(~is_hot),
            _assign_range_slices(df.where(is_hot), [*keys, *order]),
        )

    @classmethod
    def sliced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition all keys without hot key detection, for data known to be concentrated in a few keys."""
        return cls(
            tuple(keys),
            tuple(order),
            df.limit(0),
            _assign_range_slices(df, [*keys, *order]),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self._ordinary
            if self._sliced is None
            else self._ordinary.unionByName(self._sliced.drop(_SLICE_COLUMN))
        )

    def regrouped(
        self,
        transform: Callable[[DataFrame], DataFrame],
        subkeys: Sequence[str],
        order: Sequence[str],
    ) -> OrderedGroups:
        """Apply a row-wise ``transform``, subgroup by ``subkeys`` and reorder. Non-hot keys need no extra shuffle."""
        keys = (*self.keys, *subkeys)
        sliced = (
            None
            if self._sliced is None
            else _assign_range_slices(
                transform(self._sliced.drop(_SLICE_COLUMN)), [*keys, *order]
            )
        )
        return OrderedGroups(keys, tuple(order), transform(self._ordinary), sliced)

    def where(self, condition: Column) -> OrderedGroups:
        sliced = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _ordinary=self._ordinary.where(condition), _sliced=sliced)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value``, including the current row."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda slice_sum, carry: coalesce(slice_sum + carry, slice_sum, carry),
        )

    def with_running_min(self, name: str, value: Column) -> OrderedGroups:
        """Add the running minimum of ``value``, including the current row."""
        return self._with_running(name, value, F.min, least)

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of ``value``, including the current row."""
        return self._with_running(name, value, F.max, greatest)

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 64-bit row number, starting at 1 in each group."""
        return self.with_running_sum(name, lit(1))

    def with_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the row's whole group."""
        window = Window.partitionBy(*self.keys)
        return self._with(
            name,
            F.sum(value).over(window),
            carry=F.sum(F.sum(value)).over(window),
            finish=col("_carry"),
        )

    def _window(self, *subkeys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *subkeys).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> OrderedGroups:
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in the slice.
        wrapped = struct(value.alias("value"))
        return self._with(
            name,
            offset_fn(value).over(self._window()),
            carry=offset_fn(boundary_fn(wrapped, struct(*self.order))).over(
                self._slices()
            ),
            finish=coalesce(
                offset_fn(wrapped).over(self._window(_SLICE_COLUMN)), col("_carry")
            )["value"],
        )

    def _with_running(
        self, name: str, value: Column, agg_fn: Callable, combine_fn: Callable
    ) -> OrderedGroups:
        start = Window.unboundedPreceding
        return self._with(
            name,
            agg_fn(value).over(self._window().rowsBetween(start, 0)),
            carry=agg_fn(agg_fn(value)).over(self._slices().rowsBetween(start, -1)),
            finish=combine_fn(
                agg_fn(value).over(self._window(_SLICE_COLUMN).rowsBetween(start, 0)),
                col("_carry"),
            ),
        )

    def _with(
        self, name: str, window_expr: Column, carry: Column, finish: Column
    ) -> OrderedGroups:
        """Add a column computed by ``window_expr`` for non-hot keys and by ``finish`` for sliced keys.

        ``finish`` can reference the per-slice aggregate ``carry`` as ``_carry``.
        """
        ordinary = self._ordinary.withColumn(name, window_expr)
        if self._sliced is None:
            return replace(self, _ordinary=ordinary)
        slice_keys = (*self.keys, _SLICE_COLUMN)
        carry_values = materialize(
            self._sliced.groupBy(*slice_keys).agg(carry.alias("_carry"))
        ).alias("carry")
        joined = self._sliced.alias("rows").join(
            carry_values, null_safe_join_condition("rows", "carry", slice_keys)
        )
        sliced = (
            joined.select("rows.*", "_carry").withColumn(name, finish).drop("_carry")
        )
        return replace(self, _ordinary=ordinary, _sliced=sliced)


def _assign_range_slices(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into numbered slices, materialized because each evaluation would sample new bounds."""
    partitioned = df.repartitionByRange(skew.spread(df.sparkSession), *sort_keys)
    return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))
