"""Jobs that evaluate external scorers against known loan outcomes."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.labels import binary_status
from creditloom.operators import metrics
from creditloom.operators.joins import join_lookup
from creditloom.plans.bank import Bank


def confusion_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix, accuracy, error rate and precision at the 0.5 threshold."""
    return metrics.confusion_metrics(
        _load_labelled_scores(spark, input_dir), ["scorer"]
    )


def per_class_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each scorer's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.per_class_report(_load_labelled_scores(spark, input_dir), ["scorer"])


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each scorer's full ROC curve, with one point per distinct score."""
    return metrics.RankedScores(
        _load_labelled_scores(spark, input_dir), ["scorer"]
    ).roc_curve()


def roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve."""
    ranked_scores = metrics.RankedScores(
        _load_labelled_scores(spark, input_dir), ["scorer"]
    )
    return ranked_scores.summary().select("scorer", "paid", "unpaid", "auc")


def calibration_by_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each scorer's predicted and observed repayment rates in ten equal-width score bins."""
    return metrics.reliability(_load_labelled_scores(spark, input_dir), ["scorer"])


def _load_labelled_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load scores for loans with a known outcome, dropping values outside [0, 1] such as the sentinels -1 and 99."""
    bank = Bank(spark, input_dir)
    scores = (
        bank.table("outside_scores")
        .withColumnRenamed("probability", "p_paid")
        .filter("p_paid BETWEEN 0 AND 1")
    )
    outcomes = (
        bank.loans()
        .filter("status IS NOT NULL")
        .select("loan_id", binary_status().alias("status"))
    )
    return join_lookup(scores, outcomes, "loan_id")
