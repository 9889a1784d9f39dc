"""Aggregations for distribution charts: histograms, density curves and scatter grids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from creditloom.functions.labels import binary_status
from creditloom.functions.money import CENTS_PER_UNIT, to_cents
from creditloom.functions.numbers import bin_index
from creditloom.functions.sql import exprs, literal
from creditloom.operators.joins import join_summary
from creditloom.runtime import collect_bounded, create_local_df

MAX_HISTOGRAMS = 10_000
GRID_BINS = 25
# A density curve extends this many bandwidths beyond the data range.
KDE_MARGIN_BANDWIDTHS = 3
# Values are binned into cells of 1/256 bandwidth, and each cell's kernel is truncated at 10 bandwidths.
CELLS_PER_BANDWIDTH = 256
KERNEL_CUTOFF = 10


def histogram(
    values: DataFrame, group_cols: Sequence[str], bins: int, unit: int = 1
) -> DataFrame:
    """Count each group's ``value`` in equal-width bins over the group's range, including empty bins.

    The result has ``bin``, ``bin_low``, ``bin_high``, ``n`` and ``density``. Edges are divided
    by ``unit``, so money can be passed as whole cents to avoid rounding errors at bin edges.
    """
    values = values.dropna(subset=[*group_cols, "value"])
    extents = values.groupBy(*group_cols).agg(
        *exprs("count(*) AS total", "min(value) AS low", "max(value) AS high")
    )
    extent_rows = collect_bounded(
        extents, MAX_HISTOGRAMS, "groups to draw a histogram of"
    )
    widened = [
        (*group, *_widen_range(low, high, unit)) for *group, low, high in extent_rows
    ]
    ranges = create_local_df(values.sparkSession, widened, extents.schema)

    bin_col = bin_index("value", "low", "high", bins).alias("bin")
    counts = (
        values.join(broadcast(ranges), list(group_cols))
        .groupBy(*group_cols, bin_col)
        .count()
    )
    all_bins = ranges.withColumn("bin", expr(f"explode(sequence(0, {bins - 1}))"))
    return all_bins.join(counts, [*group_cols, "bin"], "left").selectExpr(
        *group_cols,
        "bin",
        f"(low + (high - low) * bin / {bins}) / {unit} AS bin_low",
        f"(low + (high - low) * (bin + 1) / {bins}) / {unit} AS bin_high",
        "nvl(count, 0) AS n",
        f"nvl(count, 0) / (total * (high - low) / {bins * unit}) AS density",
    )


def density_curve(rows: DataFrame, column: str, n_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points. A constant column yields no rows.

    Values are pre-aggregated to their mean in cells far narrower than the bandwidth, which changes
    the curve by less than 0.02%. Kernels are then evaluated per cell rather than per row, at nearby points only.
    """
    spark = rows.sparkSession
    values = rows.selectExpr(f"double({column}) AS value").dropna()
    n, stddev, low, high = values.selectExpr(
        "count(*)", "stddev_samp(value)", "min(value)", "max(value)"
    ).first()
    if low == high:
        return create_local_df(
            spark, [], "point_no int, x double, bandwidth double, density double"
        )

    # Positions below are measured in bandwidths from the start of the curve.
    bandwidth = stddev * n**-0.2
    start = low - KDE_MARGIN_BANDWIDTHS * bandwidth
    step = literal(
        ((high - low) / bandwidth + 2 * KDE_MARGIN_BANDWIDTHS) / (n_points - 1)
    )
    positions = values.selectExpr(
        f"(value - {literal(start)}) / {literal(bandwidth)} AS position"
    )
    cells = positions.groupBy(expr(f"floor(position * {CELLS_PER_BANDWIDTH})")).agg(
        *exprs("count(*) AS n", "avg(position) AS position")
    )

    first_point = f"greatest(floor((position - {KERNEL_CUTOFF}) / {step}), 0)"
    last_point = f"least(ceil((position + {KERNEL_CUTOFF}) / {step}), {n_points - 1})"
    kernels = cells.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    ).selectExpr(
        "point_no", f"n * exp(-0.5 * pow(point_no * {step} - position, 2)) AS mass"
    )
    all_points = spark.range(n_points, numPartitions=1).selectExpr(
        "id AS point_no", "0D AS mass"
    )
    masses = (
        kernels.unionByName(all_points)
        .groupBy("point_no")
        .agg(expr("sum(mass) AS mass"))
    )
    return masses.selectExpr(
        "int(point_no) AS point_no",
        f"{literal(start)} + point_no * {step} * {literal(bandwidth)} AS x",
        f"{literal(bandwidth)} AS bandwidth",
        f"mass / {literal(n * bandwidth * math.sqrt(math.tau))} AS density",
    )


def scatter_grid(
    rows: DataFrame, x: str, y: str, by: Sequence[str], bins: int = GRID_BINS
) -> DataFrame:
    """Bin points on a shared grid for a scatter plot, returning each group's count and centroid per non-empty cell."""
    points = rows.dropna(subset=[x, y]).selectExpr(
        *by, f"double({x}) AS x", f"double({y}) AS y"
    )
    x_low, x_high, y_low, y_high = points.selectExpr(
        "min(x)", "max(x)", "min(y)", "max(y)"
    ).first()
    cells = points.groupBy(
        *by,
        _bin_column("x", x_low, x_high, bins),
        _bin_column("y", y_low, y_high, bins),
    )
    return cells.agg(*exprs("count(*) AS n", f"avg(x) AS {x}", f"avg(y) AS {y}"))


def loan_transaction_grid(
    ledger: DataFrame, loans: DataFrame, bins: int = GRID_BINS
) -> DataFrame:
    """Count same-account (labelled loan, transaction) pairs, binned by loan amount (x) and transaction amount (y).

    The pairs are never materialised: both sides are pre-aggregated per account and bin, and the counts multiplied.
    """
    xs = loans.select(
        "account_id", binary_status().alias("status"), expr("double(amount) AS x")
    ).dropna()
    ys = ledger.select("account_id", to_cents("amount").alias("y")).dropna()
    y_extents = ys.groupBy("account_id").agg(
        *exprs("min(y) AS y_low", "max(y) AS y_high")
    )
    joined = join_summary(xs, y_extents, "account_id")
    x_low, x_high, y_low, y_high = joined.selectExpr(
        "min(x)", "max(x)", "min(y_low)", "max(y_high)"
    ).first()

    x_bin = _bin_column("x", x_low, x_high, bins)
    y_bin = _bin_column("y", y_low, y_high, bins, CENTS_PER_UNIT)
    x_counts = xs.groupBy("account_id", "status", x_bin).agg(expr("count(*) AS loans"))
    y_counts = ys.groupBy("account_id", y_bin).agg(expr("count(*) AS transactions"))
    cells = x_counts.join(y_counts, "account_id").groupBy("status", "x_bin", "y_bin")
    return cells.agg(expr("sum(loans * transactions) AS n"))


def _bin_column(
    column: str, low: float | None, high: float | None, bins: int, unit: int = 1
) -> Column:
    """Build the ``<column>_bin`` column over the given range. The bounds are ``None`` when there are no values."""
    low, high = _widen_range(low or 0.0, high or 0.0, unit)
    return bin_index(column, literal(low), literal(high), bins).alias(f"{column}_bin")


def _widen_range(low: float, high: float, unit: int) -> tuple[float, float]:
    """Pad a zero-width range by half a unit on each side so that it can be binned."""
    return (low, high) if low < high else (low - unit / 2, high + unit / 2)
