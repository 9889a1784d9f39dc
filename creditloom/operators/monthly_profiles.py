"""Wide vectors of monthly features, covering an account's full history or the months before a loan decision."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from creditloom.functions.dates import parse_yymmdd
from creditloom.functions.money import CENTS_PER_UNIT, to_cents, signed_amount
from creditloom.functions.sql import array_sql
from creditloom.operators.cash_flow import monthly_cash_flow
from creditloom.operators.joins import join_summary
from creditloom.operators.ledger import dated_transactions
from creditloom.runtime import checkpoint

MONTHLY_MEASURES = ["income", "transactions", "withdrawn"]
MONTHS_BEFORE_DECISION = 24
DECISION_MEASURES = {
    "income": "sum(greatest(amount, 0))",
    "withdrawn": "sum(greatest(-amount, 0))",
    "mean_balance": "avg(balance)",
    "lowest_balance": "min(balance)",
}


@dataclass(frozen=True)
class MonthlyProfiles:
    """``rows`` holds a ``profile`` array per ``account_id``; ``measures`` names its elements, e.g. ``1997-03:income``."""

    measures: list[str]
    rows: DataFrame

    @classmethod
    def of(cls, ledger: DataFrame) -> MonthlyProfiles:
        """Build profiles of log1p-transformed monthly features in one ledger scan; inactive months are 0.

        Each profile is one array rather than hundreds of columns, so its width adds no query planning overhead.
        The month list and the rows per account are bounded by the date range, regardless of transaction volume.
        """
        cash_flow_df = monthly_cash_flow(ledger).selectExpr(
            "account_id",
            f"{_month_index('month_start')} AS month",
            f"{array_sql('log1p(double({0}))', MONTHLY_MEASURES)} AS logs",
        )
        month_map_expr = expr(
            "map_from_entries(collect_list(struct(month, logs))) AS by_month"
        )
        accounts_df = checkpoint(cash_flow_df.groupBy("account_id").agg(month_map_expr))
        months = sorted(
            month
            for (month,) in accounts_df.selectExpr("explode(map_keys(by_month))")
            .distinct()
            .collect()
        )

        month_lookup_fn = (
            f"month -> nvl(by_month[month], array_repeat(0D, {len(MONTHLY_MEASURES)}))"
        )
        profile_expr = f"flatten(transform(cast({array_sql('{0}', months)} AS array<int>), {month_lookup_fn})) AS profile"
        feature_names = [
            f"{month // 12}-{month % 12 + 1:02d}:{name}"
            for month in months
            for name in MONTHLY_MEASURES
        ]
        return cls(
            feature_names,
            checkpoint(accounts_df.selectExpr("account_id", profile_expr)),
        )


def decision_profiles(
    ledger: DataFrame, loans: DataFrame, months: int = MONTHS_BEFORE_DECISION
) -> DataFrame:
    """Add to each loan a ``profile`` of its account over the ``months`` before the month of its ``loan_date``.

    This makes loans from different years comparable and prevents leakage of post-decision data. Each month,
    most recent first, holds the ``DECISION_MEASURES`` of the transactions with a non-null balance, divided by
    the loan's monthly ``payments`` and asinh-transformed. Inactive months are imputed with the means of the
    active months, so that history length alone does not increase the distance between profiles. The profile is
    null if the loan has no valid date, no positive payment or no transactions in the lookback window.
    """
    transactions_df = (
        dated_transactions(ledger)
        .filter("balance IS NOT NULL")
        .withColumn("amount", signed_amount())
    )
    cents_df = transactions_df.withColumns(
        {column: to_cents(column) for column in ("amount", "balance")}
    )
    measures_expr = expr(f"{array_sql('{0}', DECISION_MEASURES.values())} AS measures")
    monthly_df = cents_df.groupBy(
        "account_id", expr(f"{_month_index('trans_day')} AS month")
    ).agg(measures_expr)
    accounts_df = monthly_df.groupBy("account_id").agg(
        expr("map_from_entries(collect_list((month, measures))) AS by_month")
    )

    decisions_df = loans.select(
        "account_id", struct("*").alias("loan"), parse_yymmdd("loan_date").alias("day")
    )
    scale_fn = f"money -> asinh(money / IF(loan.payments > 0, {CENTS_PER_UNIT}D * loan.payments, NULL))"
    month_lookup_fn = (
        f"back -> transform(by_month[{_month_index('day')} - back], {scale_fn})"
    )
    zeros_expr = f"array_repeat(0D, {len(DECISION_MEASURES)})"
    sums_expr = f"aggregate(known, {zeros_expr}, (sums, own) -> zip_with(sums, own, (total, value) -> total + value))"
    imputed_expr = "flatten(transform(history, own -> nvl(own, means)))"
    # Without the explode, Spark would inline the means and recompute them for each inactive month.
    return (
        join_summary(decisions_df, accounts_df, "account_id", "left")
        .selectExpr(
            "loan", f"transform(sequence(1, {months}), {month_lookup_fn}) AS history"
        )
        .selectExpr("*", "array_compact(history) AS known")
        .selectExpr(
            "*",
            f"explode(array(transform({sums_expr}, total -> try_divide(total, size(known))))) AS means",
        )
        .selectExpr("loan.*", f"IF(means[0] IS NULL, NULL, {imputed_expr}) AS profile")
    )


def _month_index(date_col: str) -> str:
    return f"(12 * year({date_col}) + month({date_col}) - 1)"
