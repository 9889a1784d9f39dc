"""A single job that runs the full exploratory analysis of borrower data and rounds the statistics for reporting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.money import CENTS_PER_UNIT
from creditloom.functions.sql import exprs
from creditloom.operators import profiling, statistics
from creditloom.operators.columns import round_report, unpivot_columns, union_all
from creditloom.operators.features import LOAN_MEASURES, MODEL_FEATURES
from creditloom.operators.tabulation import class_balance
from creditloom.plans import exploration, screening
from creditloom.plans.bank import Bank
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_local_df,
)
from creditloom.sources.outputs import Outputs

REPORTS_AT_ONCE = 4


def exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile borrowers' transactions, screen the loan features, and write the rounded statistics and report tables."""
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    loans = checkpoint(bank.loan_features())
    ledger_jobs = (
        exploration.category_shares,
        exploration.account_average_histograms,
        exploration.amount_frequencies,
        exploration.scatter_grid,
        screening.chi_square_tests,
    )
    builders = {
        **{job.__name__: partial(job, spark, input_dir) for job in ledger_jobs},
        "class_balance": partial(class_balance, loans),
        "pearson_matrix": partial(
            statistics.pearson_matrix, loans, sorted([*LOAN_MEASURES, "status"])
        ),
        "spearman_matrix": partial(
            statistics.spearman_matrix, loans, "loan_id", LOAN_MEASURES
        ),
    }
    profile, correlations, regression, _ = run_concurrently(
        spark,
        partial(_profile, bank),
        partial(statistics.correlation_tests, loans, LOAN_MEASURES),
        partial(statistics.ols_significance, loans, MODEL_FEATURES),
        partial(
            map_concurrently,
            spark,
            lambda name: outputs.report(name, builders[name]()),
            builders,
            REPORTS_AT_ONCE,
        ),
    )
    sections = [
        _build_report_section(
            "profile", round_report(profile, 2), "column_name", profile.columns[1:]
        ),
        _build_report_section(
            "correlation", round_report(correlations, 4), "feature", ["r", "p_value"]
        ),
        _build_report_section(
            "regression", round_report(regression, 5), "term", ["p_value"]
        ),
    ]
    report_df = checkpoint(union_all(sections))
    outputs.report("exploration_figures", report_df)
    return report_df


def _profile(bank: Bank) -> DataFrame:
    """Compute per-column counts over loan-transaction pairs, with min, max and quartiles truncated to whole numbers."""
    values = exploration.borrower_measures(bank)
    agg_exprs = exprs(
        "sum(weight) AS rows",
        "sum(IF(value IS NULL, weight, 0)) AS missing",
        "count(value) AS `distinct`",
        *(
            f"{agg_func}(value) / {CENTS_PER_UNIT} AS {agg_func}"
            for agg_func in ("min", "max")
        ),
    )
    value_counts = values.groupBy("column_name", "value").agg(
        F.sum("weight").alias("weight")
    )
    return (
        create_local_df(
            bank.spark, zip(exploration.BORROWER_MEASURES), "column_name string"
        )
        .join(
            value_counts.groupBy("column_name").agg(*agg_exprs), "column_name", "left"
        )
        .join(profiling.box_summary(values, CENTS_PER_UNIT), "column_name", "left")
        .fillna(0, ["rows", "missing", "distinct"])
        .selectExpr(
            *(
                "column_name",
                "rows",
                "missing",
                "try_divide(100 * missing, rows) AS missing_pct",
                "`distinct`",
            ),
            *(
                f"{stat} - {stat} % 1 AS {stat}"
                for stat in ("min", "q1", "median", "q3", "max")
            ),
        )
    )


def _build_report_section(
    name: str, df: DataFrame, subject_col: str, stat_cols: Sequence[str]
) -> DataFrame:
    return unpivot_columns(
        df,
        stat_cols,
        "figure",
        keep=[f"'{name}' AS section", f"{subject_col} AS subject"],
    )
