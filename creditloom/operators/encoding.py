"""One-hot and binary encoding of a categorical column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.functions.sql import array_sql
from creditloom.runtime import collect_bounded, create_local_df

# One-hot encoding adds one entry per level to every row. A column with more levels is free text, not categorical.
MAX_LEVELS = 100_000


@dataclass(frozen=True)
class CategoryEncoder:
    """An encoder for a string column, fitted once and applicable to any DataFrame. Levels are in code point order."""

    column: str
    levels: tuple[str, ...]

    @classmethod
    def fit(
        cls, rows: DataFrame, column: str, max_levels: int = MAX_LEVELS
    ) -> CategoryEncoder:
        """Learn the non-null levels, raising an error if there are more than ``max_levels``."""
        level_rows = collect_bounded(
            rows.select(column).dropna().distinct(), max_levels, f"levels of {column}"
        )
        return cls(column, tuple(sorted(level for (level,) in level_rows)))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``one_hot``, with one flag per level, and ``bits``, the binary encoding of the 1-based level index.

        Null and unseen values are encoded as all zeros in both.
        """
        n_levels = len(self.levels)
        level_lookup = create_local_df(
            rows.sparkSession,
            enumerate(self.levels, start=1),
            f"_level int, {self.column} string",
        )
        one_hot_expr = f"concat(array_repeat(0, _level - 1), array(1), array_repeat(0, {n_levels} - _level))"
        bits_expr = array_sql(
            "getbit(nvl(_level, 0), {0})", reversed(range(n_levels.bit_length()))
        )
        return rows.join(broadcast(level_lookup), self.column, "left").selectExpr(
            *rows.columns,
            f"nvl({one_hot_expr}, array_repeat(0, {n_levels})) AS one_hot",
            f"cast({bits_expr} AS array<int>) AS bits",
        )
