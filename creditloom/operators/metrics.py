"""Evaluation metrics for model scores.

Scored input has a binary ``status`` label and a predicted probability ``p_paid``; rows missing either
are ignored. Metrics are computed separately for each group of the ``by`` columns. Paid is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.labels import DECISION_THRESHOLD, MIN_PROBABILITY
from creditloom.functions.sql import exprs, literal
from creditloom.operators.ordering import running_sums
from creditloom.runtime import checkpoint

SCORE_BINS = 10

_METRIC_EXPRS = [
    "try_divide(tp + tn, tn + fp + fn + tp) AS accuracy",
    "1 - try_divide(tp + tn, tn + fp + fn + tp) AS error_rate",
    "nvl(try_divide(tp, tp + fp), 0) AS precision_paid",
]


def confusion_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, accuracy, error rate and precision, predicting paid above ``threshold``."""
    counts_df = (
        _select_labelled_scores(predictions, by)
        .groupBy(*by)
        .agg(*exprs(*_confusion_matrix_exprs(threshold)))
    )
    return counts_df.selectExpr("*", *_METRIC_EXPRS)


def per_class_report(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus their ``macro`` and ``weighted`` averages."""

    def class_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        denominators = (f"{tp} + {fp}", f"{tp} + {fn}", f"{tp} + ({fp} + {fn}) / 2")
        return [
            f"nvl(try_divide({tp}, {denominator}), 0)" for denominator in denominators
        ]

    paid = class_metric_exprs("tp", "fp", "fn")
    unpaid = class_metric_exprs("tn", "fn", "fp")
    total = "tn + fp + fn + tp"
    report_rows = {
        "paid": [*paid, "tp + fn"],
        "unpaid": [*unpaid, "tn + fp"],
        "macro": [*(f"({p} + {u}) / 2" for p, u in zip(paid, unpaid)), total],
        "weighted": [
            *(
                f"try_divide({p} * (tp + fn) + {u} * (tn + fp), {total})"
                for p, u in zip(paid, unpaid)
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{label}', {', '.join(values)}" for label, values in report_rows.items()
    )
    return confusion_metrics(predictions, by, threshold).selectExpr(
        *by,
        f"stack({len(report_rows)}, {stack_args}) AS (label, precision_value, recall, f1, support)",
    )


def reliability(
    predictions: DataFrame, by: Sequence[str] = (), bands: int = SCORE_BINS
) -> DataFrame:
    """Compute the ``loans`` count and ``expected`` and ``observed`` paid rates per non-empty, equal-width score bin.

    Bins (``band``) are numbered from 1 and include their lower bound; the last also includes 1. ``brier`` is the
    bin's Brier score. ``log_loss`` clips probabilities, so it stays finite for a fully confident wrong prediction.
    """
    bin_expr = F.expr(f"int(least(floor(p_paid * {bands}) + 1, {bands})) AS band")
    agg_exprs = exprs(
        "count(*) AS loans",
        "avg(p_paid) AS expected",
        "avg(paid) AS observed",
        "avg(pow(p_paid - paid, 2)) AS brier",
        f"avg(-ln(greatest(IF(paid = 1, p_paid, 1 - p_paid), {literal(MIN_PROBABILITY)}))) AS log_loss",
    )
    return (
        _select_labelled_scores(predictions, by).groupBy(*by, bin_expr).agg(*agg_exprs)
    )


def calibration_errors(reliability_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute loan-weighted means of a :func:`reliability` table and the expected calibration error (``gap``)."""
    metric_exprs = {
        name: name for name in ("expected", "observed", "brier", "log_loss")
    }
    metric_exprs["gap"] = "abs(expected - observed)"
    weighted_means = (
        f"sum(loans * {expr}) / sum(loans) AS {name}"
        for name, expr in metric_exprs.items()
    )
    return reliability_df.groupBy(*by).agg(
        *exprs("sum(loans) AS total_loans", *weighted_means)
    )


class RankedScores:
    """Cumulative class counts per distinct score, in descending score order.

    The ROC curve, AUC and confusion matrix are all derived from this single aggregation.
    """

    def __init__(self, predictions: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        grouped_by_score = _select_labelled_scores(predictions, by).groupBy(
            *by, "p_paid"
        )
        counts_df = grouped_by_score.agg(
            *exprs("sum(paid) AS paid", "sum(unpaid) AS unpaid")
        )
        points_df = checkpoint(counts_df).selectExpr(
            "*", "-p_paid AS descending", "1 AS point"
        )
        self._points = running_sums(
            points_df, by, ["descending"], ["paid", "unpaid", "point"]
        )

    def roc_curve(self) -> DataFrame:
        """Return one ROC point per distinct score, numbered from the highest; a rate is null if its class is absent."""
        return self._points.selectExpr(
            *self.by,
            "running_point AS point_no",
            "p_paid AS threshold",
            "running_paid AS tp",
            "running_unpaid AS fp",
            "try_divide(running_paid, total_paid) AS tpr",
            "try_divide(running_unpaid, total_unpaid) AS fpr",
        )

    def summary(self, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Return the class counts, the :func:`confusion_metrics` columns and the exact ``auc``.

        AUC is the probability that a paid row scores higher than an unpaid one, with ties counted as half.
        """
        agg_exprs = [
            "nvl(sum(paid), 0) AS paid",
            "nvl(sum(unpaid), 0) AS unpaid",
            "try_divide(sum(unpaid * (running_paid - paid / 2)), double(sum(paid)) * sum(unpaid)) AS auc",
            *_confusion_matrix_exprs(threshold),
        ]
        return (
            self._points.groupBy(*self.by)
            .agg(*exprs(*agg_exprs))
            .selectExpr("*", *_METRIC_EXPRS)
        )


def _select_labelled_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_df = predictions.dropna(subset=["status", "p_paid"])
    return valid_df.selectExpr(*by, "p_paid", "status AS paid", "1 - status AS unpaid")


def _confusion_matrix_exprs(threshold: float) -> list[str]:
    predicted_paid = f"p_paid > {literal(threshold)}"
    return [
        f"nvl(sum(unpaid) FILTER (WHERE NOT {predicted_paid}), 0) AS tn",
        f"nvl(sum(unpaid) FILTER (WHERE {predicted_paid}), 0) AS fp",
        f"nvl(sum(paid) FILTER (WHERE NOT {predicted_paid}), 0) AS fn",
        f"nvl(sum(paid) FILTER (WHERE {predicted_paid}), 0) AS tp",
    ]
