"""Exploratory analysis jobs: data profiles, frequency tables and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc, year

from creditloom.functions.labels import binary_status, disponent_label
from creditloom.functions.money import (
    CENTS_PER_UNIT,
    CREDIT,
    TRANSACTION_TYPES,
    WITHDRAWAL,
    to_cents,
    normalize_type,
)
from creditloom.functions.sql import exprs
from creditloom.operators import distributions, profiling, sketches, tabulation
from creditloom.operators.accounts import (
    distinct_accounts,
    fill_no_loan,
    flag_disponent,
    loans_per_account,
    loans_with_history,
)
from creditloom.operators.columns import numeric_columns, unpivot_columns, union_all
from creditloom.operators.features import APPLICATION_FEATURES
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.operators.ledger import with_transaction_day
from creditloom.operators.ranking import rank_by_frequency
from creditloom.plans.bank import Bank
from creditloom.runtime import checkpoint, map_concurrently, materialize

PROFILED_COLUMNS = {
    "trans_dev": ["amount", "balance"],
    "loan_dev": ["amount", "duration", "payments"],
}
BORROWER_MEASURES = ["amount_trans", "balance", "amount_loan", "duration", "payments"]
LEDGER_BINS = 25
ACCOUNT_BINS = 30
CLASS_BINS = 40


def profile_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute counts, moments and exact percentiles for the numeric ledger and loan measures."""

    def profile_table(table_name: str) -> DataFrame:
        profile_df = profiling.profile_numeric(
            Bank(spark, input_dir).table(table_name), PROFILED_COLUMNS[table_name]
        )
        return profile_df.selectExpr(f"'{table_name}' AS table_name", "*")

    return union_all(map_concurrently(spark, profile_table, PROFILED_COLUMNS))


def profile_loan_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute counts, moments and exact percentiles for every loan feature, for review before training."""
    loans = checkpoint(
        Bank(spark, input_dir).loan_features().drop("loan_id", "account_id")
    )
    return profiling.profile_numeric(loans, numeric_columns(loans))


def profile_categorical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute value frequencies for every string column in the ledger."""
    return profiling.profile_categorical(Bank(spark, input_dir).ledger())


def amount_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank borrowers' transaction amounts by frequency, counting each transaction once per loan on its account."""
    transactions = _borrower_transactions(Bank(spark, input_dir)).withColumnRenamed(
        "amount", "amount_trans"
    )
    return rank_by_frequency(transactions, "amount_trans", weight="loans")


def category_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of cards by card type, and of borrowers' transactions by disponent (second user) flag."""
    bank = Bank(spark, input_dir)
    borrowers = flag_disponent(
        _count_account_transactions(bank).join(
            loans_per_account(bank.loans()), "account_id"
        ),
        bank.disp(),
    )
    card_shares = tabulation.shares(
        bank.table("card_dev").withColumnRenamed("card_type", "category"), "category"
    )
    disponent_shares = tabulation.shares(
        borrowers.withColumn("category", disponent_label()),
        "category",
        "loans * transactions",
    )
    return card_shares.selectExpr("'card_type' AS subject", "*").unionByName(
        disponent_shares.selectExpr("'disp' AS subject", "*")
    )


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class distribution of paid and unpaid loans, and the class weights that balance it."""
    bank = Bank(spark, input_dir)
    loans = loans_with_history(bank.loans(), bank.ledger())
    return tabulation.class_balance(loans.withColumn("status", binary_status()))


def ledger_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 25-bin histograms of transaction amounts and balances."""
    values = unpivot_columns(
        _convert_to_cents(Bank(spark, input_dir).ledger(), "amount", "balance"),
        ["amount", "balance"],
    )
    return distributions.histogram(
        values, ["column_name"], LEDGER_BINS, CENTS_PER_UNIT
    ).drop("density")


def account_average_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of the average credit, withdrawal and balance per borrower account."""
    bank = Bank(spark, input_dir)
    transactions = _convert_to_cents(bank.ledger(), "amount", "balance").withColumn(
        "trans_type", normalize_type()
    )
    averages = transactions.groupBy("account_id").agg(
        *(
            expr(
                f"avg(amount) FILTER (WHERE trans_type = '{trans_type}') AS {trans_type}"
            )
            for trans_type in (CREDIT, WITHDRAWAL)
        ),
        expr("avg(balance) AS balance"),
    )
    borrowers = checkpoint(
        averages.join(distinct_accounts(bank.loans()), "account_id", "left_semi")
    )
    values = unpivot_columns(borrowers, [CREDIT, WITHDRAWAL, "balance"], "measure")
    histogram_df = distributions.histogram(
        values, ["measure"], ACCOUNT_BINS, CENTS_PER_UNIT
    )
    return histogram_df.drop("density").withColumnRenamed("n", "accounts")


def class_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of each model feature, separately for paid and unpaid loans."""
    loans = checkpoint(
        Bank(spark, input_dir).loan_measures().select("status", *APPLICATION_FEATURES)
    )
    values = unpivot_columns(loans, APPLICATION_FEATURES, "feature", keep=["status"])
    return distributions.histogram(values, ["feature", "status"], CLASS_BINS)


def box_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts over loans joined to their account's transactions."""
    return profiling.box_summary(
        borrower_measures(Bank(spark, input_dir)), CENTS_PER_UNIT
    )


def density_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate a smooth density curve of all account balances."""
    return distributions.density_curve(Bank(spark, input_dir).ledger(), "balance")


def scatter_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 25 x 25 histogram of loan amount against transaction amount for paid and unpaid loans."""
    bank = Bank(spark, input_dir)
    return distributions.loan_transaction_grid(bank.ledger(), bank.loans())


def pivot_mean_amount(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean transaction amount per operation, pivoted by the account's loan outcome."""
    bank = Bank(spark, input_dir)
    transactions = _convert_to_cents(
        bank.ledger().dropna(subset=["account_id", "operation", "amount"]), "amount"
    )
    account_totals = transactions.groupBy("account_id", "operation").agg(
        *exprs("sum(amount) AS total", "count(*) AS n")
    )
    labelled_df = fill_no_loan(
        join_summary(
            account_totals, loans_per_account(bank.loans()), "account_id", "left"
        )
    )
    outcome_columns = {
        "no_loan": "no_loan",
        "paid": "paid",
        "unknown": "unknown_outcome",
        "unpaid": "unpaid",
    }
    return tabulation.pivot(
        labelled_df,
        "operation",
        "outcome",
        outcome_columns,
        f"sum(total) / ({CENTS_PER_UNIT} * sum(n))",
    )


def pivot_sum_amount(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact total transaction amount per month, pivoted by transaction type."""
    transactions = with_transaction_day(Bank(spark, input_dir).ledger()).filter(
        "amount IS NOT NULL"
    )
    type_columns = {
        trans_type: trans_type.replace(" ", "_") for trans_type in TRANSACTION_TYPES
    }
    monthly_df = transactions.withColumn("month_start", trunc("trans_day", "month"))
    return tabulation.pivot(
        monthly_df, "month_start", "trans_type", type_columns, "sum(amount)"
    )


def approx_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate yearly percentiles of amounts and balances in a single pass."""
    transactions = with_transaction_day(Bank(spark, input_dir).ledger()).filter(
        "trans_day IS NOT NULL"
    )
    yearly_df = transactions.withColumn("trans_year", year("trans_day"))
    return sketches.approx_percentiles(yearly_df, "trans_year", ["amount", "balance"])


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of accounts, counterparties and amounts per month, per year and overall in a single pass."""
    transactions = _convert_to_cents(
        with_transaction_day(Bank(spark, input_dir).ledger()).filter(
            "trans_day IS NOT NULL"
        ),
        "amount",
    )
    distinct_exprs = {
        "accounts": "account_id",
        "other_accounts": "other_account",
        "amounts": "bigint(amount)",
    }
    return sketches.approx_distinct_by_period(transactions, "trans_day", distinct_exprs)


def borrower_measures(bank: Bank) -> DataFrame:
    """Return the ``BORROWER_MEASURES`` of all loan-transaction pairs in long format, in cents and with a ``weight``.

    The many-to-many join is avoided by weighting each transaction by its account's loan count,
    and each loan by its account's transaction count.
    """
    transactions = _borrower_transactions(bank).selectExpr(
        "loans AS weight", "amount AS amount_trans", "balance"
    )
    loans = join_summary(
        bank.loans(), _count_account_transactions(bank), "account_id"
    ).selectExpr(
        "transactions AS weight", "amount AS amount_loan", "duration", "payments"
    )

    def unpivot_with_weight(rows: DataFrame) -> DataFrame:
        return unpivot_columns(
            materialize(_convert_to_cents(rows, *rows.columns[1:])),
            rows.columns[1:],
            keep=["weight"],
        )

    return union_all(
        map_concurrently(bank.spark, unpivot_with_weight, [transactions, loans])
    )


def _convert_to_cents(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({column: to_cents(column) for column in columns})


def _count_account_transactions(bank: Bank) -> DataFrame:
    return bank.ledger().groupBy("account_id").agg(expr("count(*) AS transactions"))


def _borrower_transactions(bank: Bank) -> DataFrame:
    """Return one row per borrower transaction, with the account's loan count in ``loans``."""
    return join_lookup(bank.ledger(), loans_per_account(bank.loans()), "account_id")
