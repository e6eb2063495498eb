"""Schema and key definitions for target tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import encode_key, surrogate_key, decode_key

# Partition column for month-partitioned fact tables.
MONTH_COLUMN = "fact_month"


@dataclass(frozen=True)
class Table:
    """A dimension or fact table definition: column SQL types (surrogate key first) and grain.

    `grain` lists the columns that uniquely identify a row and determine its surrogate key. `rising`
    may name a stored grain column that tends to increase over time; merges use it to skip old
    files. A table that doesn't store its full grain may declare an alternate key in `unique_on`.
    """

    name: str
    columns: Mapping[str, str]
    grain: tuple[str, ...]
    rising: str | None = None
    unique_on: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return next(iter(self.columns))

    @property
    def identity(self) -> tuple[str, ...]:
        """The unique key columns: `unique_on`, else the grain if stored, else the surrogate key."""
        stores_grain = self.grain and self.columns.keys() >= set(self.grain)
        return self.unique_on or (self.grain if stores_grain else (self.key,))

    def derive_key(self, *columns: str) -> Column:
        """Derive the surrogate key from `columns`, which default to the grain columns."""
        return surrogate_key(self.name, *(columns or self.grain))

    def short_key(self) -> Column:
        """Compact the key for shuffling with its grain: empty if derivable, else binary-encoded."""
        is_derived = F.col(self.key) == self.derive_key()
        return F.when(is_derived, F.lit(b"")).otherwise(encode_key(self.key))

    def full_key(self) -> Column:
        """Restore the full surrogate key from a key column compacted by `short_key`."""
        return F.when(F.length(self.key) == 0, self.derive_key()).otherwise(
            decode_key(self.key)
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add surrogate keys and select the table's columns. `df` must be unique on the grain."""
        return df.withColumn(self.key, self.derive_key()).select(*self.columns)

    def with_columns(self, **columns: str) -> "Table":
        """Return a copy of this definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def by_month(self) -> "Table":
        """Return a copy partitioned by `MONTH_COLUMN`, so updates rewrite only affected months."""
        return self.with_columns(**{MONTH_COLUMN: "string"})
