"""Model monitoring jobs: feature drift and out-of-time backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditloom.functions.dates import parse_yymmdd
from creditloom.models.logistic import fit_logistic
from creditloom.models.scaling import Scaler
from creditloom.operators.columns import union_all
from creditloom.operators.drift import feature_drift
from creditloom.operators.features import (
    APPLICATION_FEATURES,
    BASELINE_FEATURES,
    point_in_time_features,
)
from creditloom.operators.metrics import RankedScores
from creditloom.operators.sampling import train_rows
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.runtime import checkpoint, map_concurrently
from creditloom.sources.outputs import Outputs

YEARS_AT_ONCE = 8


def application_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure per-feature drift between new applications and the scoring model's training set."""
    bank = Bank(spark, input_dir)
    train = train_rows(labelled_loans(bank.loan_measures(), APPLICATION_FEATURES))
    return feature_drift(train, bank.applications(), APPLICATION_FEATURES)


def backtest_by_year(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each year's loans with a model trained on earlier years, using only transactions before each grant date."""
    bank = Bank(spark, input_dir)
    grant_year = F.year(parse_yymmdd("loan_date")).alias("grant_year")
    terms = bank.loans().select(
        "loan_id", grant_year, col("amount").alias("amount_loan"), "duration"
    )
    features = point_in_time_features(bank.ledger(), bank.loans()).join(
        terms, "loan_id"
    )
    loans = checkpoint(
        features.select("loan_id", "grant_year", "status", *BASELINE_FEATURES).dropna()
    )
    counts_by_year = dict(loans.groupBy("grant_year").count().collect()) or {0: 0}

    def backtest_year(year: int) -> DataFrame:
        train = loans.filter(f"grant_year < {year}")
        test = loans.filter(f"grant_year = {year}")
        scored = fit_logistic(train, Scaler.standard(train, BASELINE_FEATURES)).score(
            test
        )
        train_count = sum(
            count for loan_year, count in counts_by_year.items() if loan_year < year
        )
        return scored.selectExpr(
            "loan_id",
            "grant_year",
            "status",
            f"{train_count}L AS train_loans",
            "p_paid",
        )

    scored = checkpoint(
        union_all(
            map_concurrently(
                spark, backtest_year, counts_by_year, at_once=YEARS_AT_ONCE
            )
        )
    )
    Outputs(spark, output_dir).report(
        "backtest_metrics", RankedScores(scored, ["grant_year"]).summary()
    )
    return scored
