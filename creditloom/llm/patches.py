"""Merge-on-read inserts and deletes for large tables, without rewriting unchanged rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from creditloom.operators.joins import join_lookup
from creditloom.runtime import materialize


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``stored`` base table, minus rows whose ``key`` has a tombstone in ``hidden``, plus the ``added`` rows.

    ``None`` represents an empty delta. An update writes only the tombstones or added rows, so its cost scales
    with the accumulated changes.
    """

    stored: DataFrame
    key: str
    hidden: DataFrame | None = None
    added: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The current rows, with all deletes and inserts applied."""
        live_rows = (
            self.stored
            if self.hidden is None
            else self._excluding(self.stored, self.hidden)
        )
        return _append_rows(self.added, live_rows)

    def plus(self, rows: DataFrame) -> MergeOnReadTable:
        """Return a new table with ``rows`` appended."""
        return MergeOnReadTable(
            self.stored,
            self.key,
            self.hidden,
            materialize(_append_rows(self.added, rows)),
        )

    def minus(self, keys: DataFrame) -> MergeOnReadTable:
        """Return a new table with all rows matching ``keys`` deleted."""
        added = (
            None
            if self.added is None
            else materialize(self._excluding(self.added, keys))
        )
        return MergeOnReadTable(
            self.stored,
            self.key,
            materialize(_append_rows(self.hidden, keys).distinct()),
            added,
        )

    def under(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, a materialized DataFrame of distinct values for any single column."""
        (join_key,) = keys.columns
        return join_lookup(
            self.rows, keys, join_key, "left_semi", lookup_rows=keys.count()
        ).select(self.stored.columns)

    def _excluding(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return join_lookup(
            rows, keys, self.key, "left_anti", lookup_rows=keys.count()
        ).select(self.stored.columns)


def _append_rows(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    return rows if existing is None else rows.unionByName(existing)
