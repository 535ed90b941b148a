"""Product ID ranges that partition streaming tables, so that a micro-batch rewrites only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pmod, shiftright, zeroifnull

ID_RANGES_SETTING = "spark.shelflife.idRanges"
_DEFAULT_RANGE_COUNT = 32
_ID_BLOCK_BITS = 12


@dataclass(frozen=True)
class IdRanges:
    """A subset of ``count`` ID ranges. Blocks of 4096 IDs are assigned to the ranges round-robin to avoid skew.

    A range name such as ``3of32`` includes the range count, so a table can be read and rewritten with another count.
    """

    count: int
    chosen: frozenset[str]

    @classmethod
    def touched_by(cls, df: DataFrame) -> IdRanges:
        """Return the ranges that contain at least one ``product_id`` from ``df``."""
        ranges = cls(
            int(df.sparkSession.conf.get(ID_RANGES_SETTING, str(_DEFAULT_RANGE_COUNT))),
            frozenset(),
        )
        return cls(
            ranges.count,
            frozenset(
                name for (name,) in df.select(ranges.name()).distinct().collect()
            ),
        )

    def name(self) -> Column:
        """Return a column expression for each row's range name."""
        block_index = shiftright(zeroifnull("product_id"), _ID_BLOCK_BITS)
        return concat(
            pmod(block_index, lit(self.count)).cast("string"), lit(f"of{self.count}")
        )

    def all(self) -> IdRanges:
        return IdRanges(
            self.count,
            frozenset(f"{index}of{self.count}" for index in range(self.count)),
        )
