"""Global ranking across a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.sql import exprs
from creditloom.operators.joins import join_lookup
from creditloom.operators.ordering import row_numbers, running_sums
from creditloom.runtime import checkpoint


def mid_ranks(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Replace the values of each non-null column with 1-based ranks, assigning ties their average rank.

    The result has ``key``, the ranked ``columns`` and the row count ``ranked_rows``. Ties are
    aggregated before sorting. ``rows`` is scanned twice and must not change between scans.
    """
    struct_exprs = (
        f"struct({index} AS place, double({column}) + 0D AS value)"
        for index, column in enumerate(columns)
    )
    unpivoted_df = rows.selectExpr(
        key, f"explode(array({', '.join(struct_exprs)})) AS cell"
    )
    tie_counts_df = checkpoint(
        unpivoted_df.groupBy("cell.place", "cell.value").agg(expr("count(*) AS ties"))
    )
    ranks_df = running_sums(tie_counts_df, ["place"], ["value"], ["ties"]).selectExpr(
        "struct(place, value) AS cell",
        "running_ties - (ties - 1) / 2 AS rank",
        "total_ties",
    )
    ranked_df = join_lookup(
        unpivoted_df, ranks_df, "cell", lookup_rows=tie_counts_df.count()
    )
    pivot_exprs = (
        f"max(IF(cell.place = {index}, rank, NULL)) AS {column}"
        for index, column in enumerate(columns)
    )
    return ranked_df.groupBy(key).agg(
        *exprs(*pivot_exprs, "max(total_ties) AS ranked_rows")
    )


def rank_by_frequency(rows: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return each non-null value with its count ``n`` and rank ``place``, by descending count then ascending value."""
    counts_df = (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(expr(f"sum({weight}) AS n"))
    )
    with_sort_key_df = checkpoint(counts_df).selectExpr("*", "-n AS rarity")
    return row_numbers(with_sort_key_df, [], ["rarity", column], "place").drop("rarity")
