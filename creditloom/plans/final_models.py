"""Jobs that train and persist models, and batch scoring jobs that load them."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.functions.labels import DECISION_THRESHOLD
from creditloom.models.trees import Forest, decision_tree, random_forest
from creditloom.operators.columns import union_all
from creditloom.operators.features import MODEL_FEATURES
from creditloom.operators.metrics import RankedScores, calibration_errors, reliability
from creditloom.operators.sampling import class_sizes, train_rows
from creditloom.pipelines.calibration import calibrated
from creditloom.pipelines.units import (
    MODEL_FAMILIES,
    describe_model,
    load_model,
    build_pipeline,
    save_model,
)
from creditloom.plans.applications import (
    load_applications,
    complete_applications,
    with_test_loans,
)
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.scoring import format_submission
from creditloom.plans.self_training import (
    ENLARGED_KEY,
    enlarged_table,
    filter_labelled_train_rows,
)
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_local_df,
)
from creditloom.sources.outputs import Outputs
from creditloom.sources.settings import read_settings, write_settings

TUNED_SETTINGS = {"logistic": "c", "knn": "k", "network": "width"}
# The neural network minimises unweighted log loss, so on real loans its scores are already calibrated.
NEED_CALIBRATION = ("logistic", "knn", "tree", "forest")

_DECISION_SCHEMA = "source string, loan_id bigint, status int, model string, p_default double, decision string"
_SCORE_SCHEMA = "model string, source string, loan_id bigint, status int, p_paid double"
_REPORT_SCHEMA = """model string, setting string, validation_auc double, chosen boolean,
    test_auc double, test_precision double, test_accuracy double"""


def save_trees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Train the unpruned tree and the random forest on the augmented table, save both, and return their sizes."""
    outputs = Outputs(spark, output_dir)
    train = filter_labelled_train_rows(
        enlarged_table(Bank(spark, input_dir), outputs, export_dir)
    )
    trainers = {
        "tree": decision_tree,
        "forest": partial(random_forest, keys=ENLARGED_KEY),
    }

    def train_and_save(name: str) -> DataFrame:
        model = trainers[name](train, MODEL_FEATURES)
        model.save(spark, outputs.path(f"models/{name}"))
        return model.nodes().selectExpr(
            f"'{name}' AS model",
            "count_if(node = 1) AS trees",
            "count_if(feature IS NULL) AS leaves",
            "length(bin(max(node))) - 1 AS depth",
        )

    return union_all(map_concurrently(spark, train_and_save, trainers))


def score_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str,
    delivery_dir: str,
) -> DataFrame:
    """Score a batch of two raw application files with the saved tree and forest, without retraining.

    The files are read from ``delivery_dir``, and ``export_dir`` is the output directory of ``save_trees``.
    Only the account dispositions (``disp``) are read from the input directory.
    """
    applications = complete_applications(Bank(spark, input_dir), delivery_dir)
    return _score_with_trees(applications, export_dir, Outputs(spark, output_dir))


def score_with_saved_trees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Save the tree and the forest, then score the test loans and the applications with the reloaded models.

    Applications are read from the two raw files in ``delivery_dir`` if given, otherwise from the input tables.
    """
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    save_trees(spark, input_dir, outputs.folder)
    rows = with_test_loans(
        complete_applications(bank, delivery_dir),
        enlarged_table(bank, outputs, outputs.folder),
    )
    return _score_with_trees(rows, outputs.folder, outputs)


def select_final_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate five model families, select the best by validation AUC, and score the applications with it.

    Use :func:`load_final_model` to load the selected model. If either class has fewer than two training rows
    or no validation rows, no model is selected and the result is empty.
    """
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    selection = _ModelSelection(bank, outputs)
    applications = selection.scored.limit(0)
    if selection.winner:
        applications = checkpoint(
            selection.scores(selection.winner, complete_applications(bank))
        )
    outputs.export(
        "final_scores",
        format_submission(applications.selectExpr("*", "1 - p_paid AS p_default")),
    )
    validation_results = selection.report.select("model", "validation_auc", "chosen")
    return selection.scored.unionByName(applications).join(validation_results, "model")


def save_final_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save the final model without reading any applications, and return each family's metrics."""
    return _ModelSelection(Bank(spark, input_dir), Outputs(spark, output_dir)).report


def decide_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Grant or refuse each application using the final model in ``export_dir``, and quarantine unscorable ones.

    No model is trained, and neither the ledger nor the granted loans are read. Applications are read from
    the two raw files in ``delivery_dir`` if given, otherwise from the input tables.
    """
    applications = load_applications(Bank(spark, input_dir), delivery_dir)
    return _decide_applications(
        applications, load_final_model(spark, export_dir), Outputs(spark, output_dir)
    )


def score_with_final_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select, save and reload the final model, then return decisions for applications and, as a control, test loans.

    The result is empty if no model can be selected.
    """
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    selection = _ModelSelection(bank, outputs)
    if not selection.winner:
        return create_local_df(spark, [], _DECISION_SCHEMA)
    rows = with_test_loans(load_applications(bank), selection.loans)
    return _decide_applications(rows, load_final_model(spark, outputs.folder), outputs)


def calibrate_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    families: Collection[str] = NEED_CALIBRATION,
) -> DataFrame:
    """Return each family's raw scores and calibrated repayment probabilities for test loans and applications.

    Each model is fitted with the validation set held out, calibrated on that set, and saved as a single pipeline,
    ``models/calibrated_<family>``, which is reloaded for scoring. The reports compare predicted and observed test
    outcomes before and after calibration. The result is empty if the training or validation set lacks a class.
    """
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    load_loans = partial(labelled_loans, bank.loan_features(), MODEL_FEATURES)
    loans, applications = run_concurrently(
        spark, load_loans, partial(complete_applications, bank)
    )
    models = _train_candidate_models(train_rows(loans), families)
    empty_df = create_local_df(spark, [], f"{_SCORE_SCHEMA}, raw_p_paid double")

    def calibrate_and_score(family: str) -> DataFrame:
        save_model(
            calibrated(models[family], loans.filter("validation")),
            outputs.folder,
            f"calibrated_{family}",
        )
        scored = load_model(outputs.folder, f"calibrated_{family}").transform(
            with_test_loans(applications, loans)
        )
        return scored.withColumn("model", lit(family)).select(empty_df.columns)

    scored = checkpoint(
        union_all([empty_df, *map_concurrently(spark, calibrate_and_score, models)])
    )
    unpivot_expr = (
        "stack(2, 'raw', raw_p_paid, 'calibrated', p_paid) AS (scores, p_paid)"
    )
    binned = checkpoint(
        reliability(
            scored.selectExpr("model", "status", unpivot_expr), ["model", "scores"]
        )
    )
    outputs.reports(
        {
            "reliability": binned,
            "calibration_errors": calibration_errors(binned, ["model", "scores"]),
        }
    )
    return scored


def load_final_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the most recently selected pipeline from ``output_dir``. It expects unscaled features."""
    if not read_settings(spark, f"{output_dir}/models/final_choice")["family"]:
        raise LookupError(
            f"The selection in {output_dir} had too few loans to choose a model."
        )
    return load_model(output_dir, "final_model")


class _ModelSelection:
    """Train five candidate ``models``, keep their holdout predictions in ``scored``, and save the best (``winner``)."""

    def __init__(self, bank: Bank, outputs: Outputs):
        spark = bank.spark
        self.loans = labelled_loans(bank.loan_features(), MODEL_FEATURES)
        self.models = _train_candidate_models(train_rows(self.loans))
        holdout = self.loans.selectExpr(
            "*", "IF(validation, 'validation', split) AS source"
        ).filter("source != 'train'")
        model_scores = map_concurrently(
            spark, partial(self.scores, rows=holdout), self.models
        )
        self.scored = checkpoint(
            union_all([create_local_df(spark, [], _SCORE_SCHEMA), *model_scores])
        )

        summary = RankedScores(self.scored, ["model", "source"]).summary().collect()
        self._measures = {(row.model, row.source): row for row in summary}
        self.winner = max(
            self.models,
            key=lambda name: self._measures[name, "validation"].auc,
            default=None,
        )
        self.report = create_local_df(
            spark, map(self._report_line, self.models), _REPORT_SCHEMA
        )
        if self.winner:
            save_model(self.models[self.winner], outputs.folder, "final_model")
        write_settings(
            spark, outputs.path("models/final_choice"), {"family": self.winner}
        )
        outputs.report("model_selection", self.report)

    def scores(self, name: str, rows: DataFrame) -> DataFrame:
        scored = self.models[name].transform(rows)
        return scored.select(
            lit(name).alias("model"), "source", "loan_id", "status", "p_paid"
        )

    def _report_line(self, name: str) -> tuple:
        setting = (
            f"{TUNED_SETTINGS[name]} = {describe_model(self.models[name]).setting}"
            if name in TUNED_SETTINGS
            else None
        )
        test_summary = self._measures.get((name, "test"))
        test_metrics = (
            getattr(test_summary, metric, None)
            for metric in ("auc", "precision_paid", "accuracy")
        )
        return (
            name,
            setting,
            self._measures[name, "validation"].auc,
            name == self.winner,
            *test_metrics,
        )


def _train_candidate_models(
    train: DataFrame, families: Collection[str] = MODEL_FAMILIES
) -> dict[str, PipelineModel]:
    """Fit one model per family with the validation set held out. Return an empty dict if there are too few loans."""
    fit_df = train.filter("NOT validation")
    if min(class_sizes(fit_df)) < 2 or not all(class_sizes(train.filter("validation"))):
        return {}

    def fit(family: str) -> PipelineModel:
        pipeline = build_pipeline(
            family, MODEL_FEATURES, **({"refit": False} if family == "knn" else {})
        )
        # k-NN and the network use the validation rows for hyperparameter tuning only, not for fitting.
        return pipeline.fit(train if family in ("knn", "network") else fit_df)

    return dict(zip(families, map_concurrently(train.sparkSession, fit, families)))


def _decide_applications(
    rows: DataFrame, model: PipelineModel, outputs: Outputs
) -> DataFrame:
    decision_expr = f"nvl(obstacle, IF(p_default < {DECISION_THRESHOLD}, 'grant', 'refuse')) AS decision"
    columns = (
        "source",
        "loan_id",
        "status",
        f"'{describe_model(model).family}' AS model",
        "p_default",
        decision_expr,
    )
    decisions = checkpoint(
        model.transform(checkpoint(rows)).selectExpr(*columns, "obstacle")
    )
    applications = decisions.filter("source = 'application'")
    unscored = applications.filter("obstacle IS NOT NULL").selectExpr(
        "loan_id", "obstacle AS reason"
    )
    run_concurrently(
        outputs.spark,
        partial(outputs.table, "unscored_applications", unscored),
        partial(
            outputs.export,
            "final_scores",
            format_submission(applications.filter("obstacle IS NULL")),
        ),
    )
    return decisions.drop("obstacle")


def _score_with_trees(rows: DataFrame, saved_dir: str, outputs: Outputs) -> DataFrame:
    def score(name: str) -> DataFrame:
        scored = Forest.load(outputs.spark, f"{saved_dir}/models/{name}").score(rows)
        scored = checkpoint(
            scored.selectExpr("source", "loan_id", "status", "1 - p_paid AS p_default")
        )
        outputs.export(
            f"{name}_scores", format_submission(scored.filter("source = 'application'"))
        )
        return scored.selectExpr(f"'{name}' AS model", "*")

    return union_all(map_concurrently(outputs.spark, score, ["tree", "forest"]))
