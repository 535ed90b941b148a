"""Slowly changing dimension definition, shared by the history operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import struct

# Sort order of a key's versions. ``scd_id`` breaks ties, which occur only in a corrupt history.
VERSION_ORDER = ("valid_from", "scd_id")


@dataclass(frozen=True)
class Dimension:
    """A dimension's business keys, its attributes, and the tracked attributes whose changes create a new version.

    ``attributes`` are listed in tie-breaking order for resolving conflicting source records with the same key.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.keys or not self.tracked:
            raise ValueError(
                "a dimension needs a key and at least one tracked attribute"
            )
        if unknown_cols := set(self.tracked) - set(self.attributes):
            raise ValueError(
                f"tracked columns that are not attributes: {sorted(unknown_cols)}"
            )

    @property
    def untracked(self) -> tuple[str, ...]:
        return tuple(name for name in self.attributes if name not in self.tracked)

    def tracked_values(self) -> Column:
        """Return the tracked columns as a struct for comparison."""
        return struct(*self.tracked)
