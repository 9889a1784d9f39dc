"""Evaluation and significance reports shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.operators.metrics import (
    RankedScores,
    confusion_metrics,
    per_class_report,
)
from creditloom.operators.statistics import correlation_tests, ols_significance
from creditloom.runtime import run_concurrently
from creditloom.sources.outputs import Outputs


def report_ranking(
    outputs: Outputs, model: str, scored: DataFrame, by: Sequence[str] = ()
) -> RankedScores:
    """Write the ROC curve, AUC, confusion matrix, accuracy and precision for held-out scores."""
    ranked_scores = RankedScores(scored, by)
    outputs.reports(
        {
            f"{model}_roc_curve": ranked_scores.roc_curve(),
            f"{model}_metrics": ranked_scores.summary(),
        }
    )
    return ranked_scores


def report_decisions(outputs: Outputs, model: str, scored: DataFrame) -> None:
    """Write the accuracy, confusion matrix and per-class report for held-out scores."""
    outputs.reports(
        {
            f"{model}_metrics": confusion_metrics(scored),
            f"{model}_per_class": per_class_report(scored),
        }
    )


def report_significance(
    outputs: Outputs, loans: DataFrame, features: Sequence[str]
) -> None:
    """Write each feature's OLS p-value and its correlation with loan status."""
    run_concurrently(
        outputs.spark,
        lambda: outputs.report(
            "regression_significance", ols_significance(loans, features)
        ),
        lambda: outputs.report(
            "status_correlations", correlation_tests(loans, features)
        ),
    )
