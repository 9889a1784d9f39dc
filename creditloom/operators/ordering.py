"""Skew-resistant row numbers, running aggregates and sorted output for groups of any size.

A regular window processes each group in a single task. Here each large group is instead range-partitioned
into slices of similar size. Each slice is windowed independently and gets the state of the preceding slices
from a small table of range boundaries or slice totals. The input is scanned once to sample the boundaries,
again if totals are needed, and once for the result; checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from creditloom.functions.sql import array_sql
from creditloom.runtime import checkpoint, parallelism, create_local_df

SLICES_PER_TASK = 4
FEWEST_ROWS_PER_SLICE = 10_000
PROBES_PER_SLICE = 32

GroupKey = tuple


def row_numbers(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    name: str,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add a bigint column that numbers each group's rows from 1 in ascending ``order``.

    ``per_group`` is an optional table with at most one row per group, left-joined in the same shuffle.
    """
    boundaries = _RangeBoundaries(rows, groups, order)
    slice_sizes = boundaries.totals("count(*)", if_empty=0)
    row_offsets = {
        group: list(accumulate(sizes, initial=0))
        for group, sizes in slice_sizes.items()
    }
    sliced_df = boundaries.labelled(row_offsets, "array<bigint>").selectExpr(
        "*", "nvl(_carry[_slice], 0) AS _before"
    )
    extra_cols = []
    if per_group is not None:
        sliced_df = sliced_df.join(
            boundaries.for_every_slice(per_group), [*groups, "_slice"], "left"
        )
        extra_cols = per_group.drop(*groups).columns
    return sliced_df.selectExpr(
        *rows.columns,
        *extra_cols,
        f"_before + row_number() OVER ({boundaries.window}) AS {name}",
    )


def running_sums(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add each count column's cumulative sum in ascending ``order`` (``running_<count>``) and group total (``total_<count>``)."""
    boundaries = _RangeBoundaries(rows, groups, order)
    prefix_sums = {
        group: [list(accumulate(sums, initial=0)) for sums in zip(*slice_totals)]
        for group, slice_totals in boundaries.totals(
            array_sql("sum({0})", counts), if_empty=[0] * len(counts)
        ).items()
    }
    running_window = (
        f"OVER ({boundaries.window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    full_window = f"OVER ({boundaries.window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    carry_exprs, output_exprs = [], []
    for i, column in enumerate(counts):
        carry_exprs.append(f"_carry[{i}][_slice] AS _before_{column}")
        carry_exprs.append(f"element_at(_carry[{i}], -1) AS _all_{column}")
        output_exprs.append(
            f"sum({column}) {running_window} + nvl(_before_{column}, 0) AS running_{column}"
        )
        output_exprs.append(
            f"nvl(_all_{column}, sum({column}) {full_window}) AS total_{column}"
        )
    sliced_df = boundaries.labelled(prefix_sums, "array<array<bigint>>").selectExpr(
        "*", *carry_exprs
    )
    return sliced_df.selectExpr(*rows.columns, *output_exprs)


def with_previous_row(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the previous row's ``order`` columns as a struct, which is null for a group's first row.

    Each boundary is the last row of its slice, so it supplies the lag value for the next slice's first row.
    """
    boundaries = _RangeBoundaries(rows, groups, order)
    previous_boundary = (
        f"struct({', '.join(f'_cuts[_slice - 1].{column}' for column in order)})"
    )
    sliced_df = boundaries.labelled().withColumn(
        "_before", expr(f"IF(_slice > 0, {previous_boundary}, NULL)")
    )
    lag_expr = f"lag(struct({', '.join(order)})) OVER ({boundaries.window})"
    return sliced_df.selectExpr(*rows.columns, f"nvl({lag_expr}, _before) AS {name}")


def partition_for_export(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition and sort so that a write partitioned by ``groups`` keeps each group ordered across its files.

    Small groups are hash-partitioned across all tasks and produce one file each. The slices of all large
    groups are numbered sequentially and distributed evenly, so each large group spans consecutive tasks.
    """
    boundaries = _RangeBoundaries(rows, groups, order)
    num_partitions = parallelism(rows.sparkSession)
    *slice_offsets, total_slices = accumulate(
        (len(bounds) + 1 for bounds in boundaries.cuts.values()), initial=0
    )
    range_partition_expr = (
        f"int((_carry + _slice) * {num_partitions} DIV {max(total_slices, 1)})"
    )
    partition_expr = f"nvl({range_partition_expr}, pmod(hash({', '.join(groups)}), {num_partitions})) AS _task"
    assigned_df = boundaries.labelled(
        dict(zip(boundaries.cuts, slice_offsets)), "bigint"
    ).selectExpr(*rows.columns, partition_expr)
    return (
        assigned_df.repartitionById(num_partitions, "_task")
        .sortWithinPartitions(*groups, *order)
        .drop("_task")
    )


def split_into_segments(
    rows: DataFrame, group: str, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each group by ``order`` into similarly sized segments and add the 0-based segment index as ``stretch``.

    Also return the multi-segment groups with their segment count (``stretches``), at most a few rows per task.
    """
    boundaries = _RangeBoundaries(rows, [group], order)
    segment_counts = [
        (key, len(bounds) + 1) for (key,), bounds in boundaries.cuts.items()
    ]
    schema = f"{group} {rows.schema[group].dataType.simpleString()}, stretches int"
    segmented_df = boundaries.labelled().selectExpr(*rows.columns, "_slice AS stretch")
    return segmented_df, create_local_df(rows.sparkSession, segment_counts, schema)


def search_sorted(
    rows: DataFrame,
    array_col: str,
    value: str,
    max_length: int,
    name: str,
    comparison: str = "<=",
) -> DataFrame:
    """Add the number of elements in a sorted array that are ``<=`` or ``<`` the value, or 0 for null input.

    Arrays must not exceed ``max_length``. The binary search uses one projection per step to stay within codegen.
    """
    result_df = rows.withColumn(name, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        condition = f"get({array_col}, {name} + {2**bit - 1}) {comparison} {value}"
        result_df = result_df.withColumn(
            name, expr(f"{name} + IF({condition}, {2**bit}, 0)")
        )
    return result_df


class _RangeBoundaries:
    """Sampled sort keys that split each large group into slices, each key being an inclusive upper bound.

    There are at most ``SLICES_PER_TASK`` boundaries per cluster task, which limits the size of
    everything collected or broadcast here.
    """

    def __init__(self, rows: DataFrame, groups: Sequence[str], order: Sequence[str]):
        self.rows = rows
        self.groups = list(groups)
        self.order = list(order)
        self.cuts = self._cut_points()
        if any(len(set(bounds)) < len(bounds) for bounds in self.cuts.values()):
            # Duplicate sort keys fill a whole slice. Add checkpointed row IDs as a tiebreaker so they can be split.
            self.rows = checkpoint(
                rows.withColumn("_row_id", monotonically_increasing_id())
            )
            self.order.append("_row_id")
            self.cuts = self._cut_points()
        self.window = f"PARTITION BY {', '.join([*groups, '_slice'])} ORDER BY {', '.join(self.order)}"

    def totals(self, agg_expr: str, if_empty: object) -> dict[GroupKey, list]:
        """Collect the per-slice aggregates of each large group."""
        slice_totals = {
            group: [if_empty] * (len(bounds) + 1) for group, bounds in self.cuts.items()
        }
        if slice_totals:
            totals_df = (
                self.labelled(how="inner")
                .groupBy(*self.groups, "_slice")
                .agg(expr(agg_expr))
            )
            for *group, slice_index, total in totals_df.collect():
                slice_totals[tuple(group)][slice_index] = total
        return slice_totals

    def labelled(
        self,
        carry: dict[GroupKey, list] | None = None,
        carry_type: str = "int",
        how: str = "left",
    ) -> DataFrame:
        """Add each row's ``_slice`` index and its group's ``_cuts`` and ``_carry``, both null for small groups."""
        rows = self._with_cuts(self.rows, carry, carry_type, how).withColumn(
            "_sort_key", struct(*self.order)
        )
        max_boundaries = max(map(len, self.cuts.values()), default=0)
        return search_sorted(rows, "_cuts", "_sort_key", max_boundaries, "_slice", "<")

    def for_every_slice(self, per_group: DataFrame) -> DataFrame:
        """Replicate each group's row once per ``_slice`` of that group."""
        slice_expr = "explode(sequence(0, nvl(array_size(_cuts), 0))) AS _slice"
        return self._with_cuts(per_group, None, "int", "left").selectExpr(
            *per_group.columns, slice_expr
        )

    def _with_cuts(
        self,
        rows: DataFrame,
        carry: dict[GroupKey, list] | None,
        carry_type: str,
        how: str,
    ) -> DataFrame:
        group_fields = [
            f"_{group} {self.rows.schema[group].dataType.simpleString()}"
            for group in self.groups
        ]
        struct_type = f"struct<_cuts: array<{self.rows.select(self.order).schema.simpleString()}>, _carry: {carry_type}>"
        large_groups_df = create_local_df(
            rows.sparkSession,
            [
                (*group, (bounds, carry and carry[group]))
                for group, bounds in self.cuts.items()
            ],
            ", ".join([*group_fields, f"_large {struct_type}"]),
        )
        if self.groups:
            join_condition = expr(
                " AND ".join(f"{group} <=> _{group}" for group in self.groups)
            )
            rows = rows.join(broadcast(large_groups_df), join_condition, how)
        else:
            rows = rows.withColumn("_large", large_groups_df.scalar())
        return rows.selectExpr("*", "_large.*")

    def _cut_points(self) -> dict[GroupKey, list[tuple]]:
        """Compute boundaries by sampling once for the minimum slice size, then downsampling to the cluster's parallelism."""
        sample_df = self.rows.select(*self.groups, *self.order).sample(
            PROBES_PER_SLICE / FEWEST_ROWS_PER_SLICE, seed=0
        )
        sample_df = checkpoint(sample_df)
        if (sample_size := sample_df.count()) <= PROBES_PER_SLICE:
            return {}
        target_size = (
            PROBES_PER_SLICE * SLICES_PER_TASK * parallelism(self.rows.sparkSession)
        )
        samples = sample_df.sample(
            min(target_size / sample_size, 1.0), seed=1
        ).toArrow()
        sorted_samples = samples.sort_by(
            [(column, "ascending") for column in self.order], null_placement="at_start"
        )
        keys_by_group = defaultdict(list)
        for row in zip(*sorted_samples.to_pydict().values()):
            keys_by_group[row[: len(self.groups)]].append(row[len(self.groups) :])
        return {
            group: bounds
            for group, sort_keys in keys_by_group.items()
            if (bounds := sort_keys[PROBES_PER_SLICE::PROBES_PER_SLICE])
        }
