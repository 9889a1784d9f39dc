"""Frequency tables, pivots and crosstabs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creditloom.functions.labels import disponent_label
from creditloom.functions.money import normalize_type
from creditloom.functions.sql import exprs
from creditloom.operators.accounts import flag_disponent
from creditloom.operators.joins import join_summary


def shares(rows: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return each non-null value of the column with its count ``n`` and its ``share`` of the non-null total."""
    counts_df = (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(expr(f"sum({weight}) AS n"))
    )
    return counts_df.withColumn("share", col("n") / counts_df.agg(F.sum("n")).scalar())


def class_balance(rows: DataFrame) -> DataFrame:
    """Return the count, share and balanced class weight of each 1/0 ``status``."""
    counts_df = rows.selectExpr(
        "count_if(status = 0) AS unpaid", "count_if(status = 1) AS paid"
    )
    classes_df = counts_df.selectExpr(
        "*", "stack(2, 0, unpaid, 1, paid) AS (status, loans)"
    ).filter("loans > 0")
    weight = "(unpaid + paid) / ((sign(unpaid) + sign(paid)) * loans) AS weight"
    return classes_df.selectExpr(
        "status", "loans", "loans / (unpaid + paid) AS share", weight
    )


def crosstab(rows: DataFrame, feature: str) -> DataFrame:
    """Count unpaid and paid rows for each non-null category of ``feature``. Expects a 1/0 ``status``."""
    grouped = rows.dropna(subset=[feature, "status"]).groupBy(
        col(feature).cast("string").alias("category")
    )
    counts_df = grouped.agg(
        *exprs("count_if(status = 0) AS unpaid", "count_if(status = 1) AS paid")
    )
    return counts_df.selectExpr(f"'{feature}' AS feature", "*")


def pivot(
    rows: DataFrame, index: str, column: str, levels: Mapping[str, str], agg_expr: str
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per level, applying ``agg_expr``, such as ``avg(amount)``.

    ``levels`` maps each value of ``column`` to its output column name. Other values are dropped.
    Empty cells are null.
    """
    filtered_df = rows.filter(col(index).isNotNull() & col(column).isin(*levels))
    return (
        filtered_df.groupBy(index)
        .pivot(column, list(levels))
        .agg(expr(agg_expr))
        .toDF(index, *levels.values())
    )


def status_crosstab(
    ledger_df: DataFrame, loans_df: DataFrame, disp_df: DataFrame
) -> DataFrame:
    """Return the :func:`crosstab` of loans by disponent presence, and of loan-transaction pairs by transaction type.

    To avoid a many-to-many join, both sides are pre-aggregated per account and their counts multiplied.
    """
    outcome_exprs = exprs(
        "count_if(status != 1) AS unpaid", "count_if(status = 1) AS paid"
    )
    borrowers_df = flag_disponent(
        loans_df.filter("status IS NOT NULL").groupBy("account_id").agg(*outcome_exprs),
        disp_df,
    )

    # One row per account and type, plus a subtotal row per account that counts each of its loans once.
    type_counts_df = ledger_df.groupBy(
        "account_id", normalize_type().alias("trans_type")
    ).count()
    activity_df = type_counts_df.groupingSets(
        [["account_id", "trans_type"], ["account_id"]], "account_id", "trans_type"
    ).agg(
        *exprs(
            "grouping(trans_type) = 1 AS whole_account", "sum(count) AS transactions"
        )
    )
    joined_df = join_summary(
        activity_df, borrowers_df.withColumn("disp", disponent_label()), "account_id"
    ).selectExpr(
        "IF(whole_account, 'disp', 'trans_type') AS feature",
        "IF(whole_account, disp, trans_type) AS category",
        "IF(whole_account, 1, transactions) AS times",
        "unpaid",
        "paid",
    )
    total_exprs = exprs("sum(times * unpaid) AS unpaid", "sum(times * paid) AS paid")
    return (
        joined_df.filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(*total_exprs)
    )
