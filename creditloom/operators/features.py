"""Per-account behavioural features and the feature tables used for model training.

The ledger is always aggregated to one row per account before it is joined to the loans. This takes
one scan with partial aggregation, so even a heavily skewed account shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from creditloom.functions.dates import parse_yymmdd, count_whole_periods
from creditloom.functions.labels import binary_status
from creditloom.functions.money import CENTS_PER_UNIT, to_cents, signed_amount
from creditloom.functions.sql import exprs
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.operators.ledger import with_transaction_day
from creditloom.operators.ordering import search_sorted

ACCOUNT_MEASURES = [
    "amount_std",
    "amount_mean",
    "num_transactions",
    "total_withdrawn",
    "average_withdrawn",
    "balance_std",
    "balance_mean",
    "date_diff",
]
# All numeric loan features in alphabetical order, used for statistical screening.
LOAN_MEASURES = sorted([*ACCOUNT_MEASURES, "amount_loan", "duration"])
# Features available for a new application. The main model adds the disponent (second user) flag.
APPLICATION_FEATURES = [
    "average_withdrawn",
    "balance_std",
    "balance_mean",
    "date_diff",
    "amount_loan",
    "duration",
]
MODEL_FEATURES = [*APPLICATION_FEATURES, "disp"]
# Features used by the untuned baseline models.
BASELINE_FEATURES = [
    "amount_std",
    "amount_mean",
    "num_transactions",
    "total_withdrawn",
    "balance_std",
    "balance_mean",
    "amount_loan",
    "duration",
]
# Features used to compare models trained with and without PCA.
COMPARISON_FEATURES = [
    "num_transactions",
    "total_withdrawn",
    "average_withdrawn",
    "balance_std",
    "balance_mean",
    "amount_loan",
    "disp",
]


def account_features(ledger: DataFrame) -> DataFrame:
    """Compute the eight :data:`ACCOUNT_MEASURES` per account from a batch or stream of transactions.

    Amounts are signed, each aggregate ignores nulls independently, and ``*_std`` columns are sample
    standard deviations. ``date_diff`` is the length of the history in whole 30-day periods.
    """
    return _measures(
        _aggregate_totals(_prepare_transactions(ledger), "account_id"), "account_id"
    )


def loan_features(accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each loan with its account features, loan terms and binary status.

    Loans with no matching row in ``accounts``, and therefore no transactions, are dropped.
    """
    terms_df = loans.select(
        "loan_id",
        "account_id",
        col("amount").alias("amount_loan"),
        "duration",
        binary_status().alias("status"),
    )
    leading_cols = [
        "loan_id",
        "account_id",
        *ACCOUNT_MEASURES,
        "amount_loan",
        "duration",
        "status",
    ]
    extra_cols = [column for column in accounts.columns if column not in leading_cols]
    return join_summary(terms_df, accounts, "account_id").select(
        *leading_cols, *extra_cols
    )


def model_table(loans: DataFrame) -> DataFrame:
    """Select the loan ID, the main model's seven features and the label from :func:`loan_features` output."""
    return loans.select("loan_id", *APPLICATION_FEATURES, "status", "disp")


def scenario_features(accounts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Build the main model's features for hypothetical loans without duplicating ledger rows."""
    return join_summary(scenarios, accounts, "account_id").select(
        "scenario_id", "account_id", *MODEL_FEATURES
    )


def point_in_time_features(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each loan's account features using only transactions dated before its grant date.

    An account's grant dates split its history into segments. Each transaction is aggregated into one
    segment and the segment totals are then accumulated, so multiple loans never fan out ledger rows.
    """
    dated_loans_df = loans.withColumn("grant_day", parse_yymmdd("loan_date")).filter(
        "grant_day IS NOT NULL"
    )
    grants_df = dated_loans_df.groupBy("account_id").agg(
        expr("sort_array(collect_set(grant_day)) AS grant_days")
    )
    total_grants, max_grants = grants_df.selectExpr(
        "nvl(sum(size(grant_days)), 0)", "nvl(max(size(grant_days)), 0)"
    ).first()
    transactions_df = join_lookup(
        _prepare_transactions(ledger).filter("trans_day IS NOT NULL"),
        grants_df,
        "account_id",
        lookup_rows=total_grants,
    )
    segmented_df = search_sorted(
        transactions_df, "grant_days", "trans_day", max_grants, "stretch"
    )

    segments_df = grants_df.selectExpr(
        "account_id", "posexplode(grant_days) AS (stretch, grant_day)"
    )
    segment_totals_df = segments_df.join(
        _aggregate_totals(segmented_df, "account_id", "stretch"),
        ["account_id", "stretch"],
        "left",
    )
    totals_df = _cumulative_totals(segment_totals_df).filter("first_day IS NOT NULL")
    keys = ["account_id", "grant_day"]
    return dated_loans_df.join(_measures(totals_df, *keys), keys).select(
        "loan_id", "account_id", *ACCOUNT_MEASURES, binary_status().alias("status")
    )


def _prepare_transactions(ledger: DataFrame) -> DataFrame:
    signed_df = (
        with_transaction_day(ledger)
        .filter("account_id IS NOT NULL")
        .withColumn("amount", signed_amount())
    )
    return signed_df.select(
        "account_id",
        "trans_day",
        to_cents("amount").alias("amount"),
        to_cents("balance").alias("balance"),
    )


def _aggregate_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts, sums in cents, sums of squared deviations, and the first and last date per key."""
    agg_exprs = [
        "count_if(amount < 0) AS withdrawals",
        "sum(IF(amount < 0, -amount, 0)) AS withdrawn",
        "min(trans_day) AS first_day",
        "max(trans_day) AS last_day",
    ]
    for column in ("amount", "balance"):
        agg_exprs += [
            f"count({column}) AS {column}_count",
            f"sum({column}) AS {column}_sum",
            f"var_pop({column}) * count({column}) AS {column}_scatter",
        ]
    return transactions.groupBy(*keys).agg(*exprs(*agg_exprs))


def _cumulative_totals(segment_totals: DataFrame) -> DataFrame:
    """Convert per-segment totals to running totals. Each window partition has at most one row per calendar day."""
    running_window = (
        "OVER (PARTITION BY account_id ORDER BY grant_day ROWS UNBOUNDED PRECEDING)"
    )
    total_exprs = [
        f"sum(withdrawals) {running_window} AS withdrawals",
        f"sum(withdrawn) {running_window} AS withdrawn",
        f"min(first_day) {running_window} AS first_day",
        f"max(last_day) {running_window} AS last_day",
    ]
    offset_exprs = []
    for column in ("amount", "balance"):
        count_col, mean_expr, offset_col = (
            f"{column}_count",
            f"try_divide({column}_sum, {column}_count)",
            f"{column}_offset",
        )
        # Shift the means by the first segment's mean to avoid catastrophic cancellation on large balances.
        offset_exprs.append(
            f"{mean_expr} - first({mean_expr}, true) {running_window} AS {offset_col}"
        )
        n, offset_sum, offset_sq_sum = (
            f"sum({count_col} * pow({offset_col}, {power})) {running_window}"
            for power in (0, 1, 2)
        )
        between_segment_ss = (
            f"greatest({offset_sq_sum} - pow({offset_sum}, 2) / {n}, 0)"
        )
        total_exprs += [
            f"sum({count_col}) {running_window} AS {count_col}",
            f"sum({column}_sum) {running_window} AS {column}_sum",
            f"sum({column}_scatter) {running_window} + {between_segment_ss} AS {column}_scatter",
        ]
    return segment_totals.selectExpr("*", *offset_exprs).selectExpr(
        "account_id", "grant_day", *total_exprs
    )


def _measures(totals: DataFrame, *keys: str) -> DataFrame:
    def mean_expr(column: str) -> str:
        return f"try_divide({column}_sum, {CENTS_PER_UNIT} * {column}_count) AS {column}_mean"

    def stddev_expr(column: str) -> str:
        # In cents, n * sum of squared deviations is an integer. Rounding preserves ties between equal short histories.
        n = f"double({column}_count)"
        return f"sqrt(try_divide(rint({n} * {column}_scatter), {n} * ({n} - 1))) / {CENTS_PER_UNIT} AS {column}_std"

    return totals.withColumn(
        "date_diff", count_whole_periods("first_day", "last_day")
    ).selectExpr(
        *keys,
        stddev_expr("amount"),
        mean_expr("amount"),
        "amount_count AS num_transactions",
        f"withdrawn / {CENTS_PER_UNIT} AS total_withdrawn",
        f"withdrawn / ({CENTS_PER_UNIT} * greatest(withdrawals, 1)) AS average_withdrawn",
        stddev_expr("balance"),
        mean_expr("balance"),
        "date_diff",
    )
