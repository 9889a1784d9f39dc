"""Jobs that save the tuned logistic regression, k-NN and neural network pipelines, and reload them for scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal
from creditloom.operators.columns import union_all
from creditloom.operators.features import APPLICATION_FEATURES
from creditloom.pipelines.units import (
    describe_model,
    load_model,
    build_pipeline,
    save_model,
)
from creditloom.plans.applications import complete_applications, with_test_loans
from creditloom.plans.bank import Bank
from creditloom.plans.scoring import format_submission
from creditloom.plans.self_training import (
    build_augmented_pipeline,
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

MODELS = ("logistic", "knn", "network")


def save_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Tune the three models, save each with its scaler, and return their features and selected hyperparameters.

    These are the same models that ``score_applications``, ``train_knn`` and ``train_neural_net`` train.
    """
    outputs = Outputs(spark, output_dir)
    train_df = filter_labelled_train_rows(
        enlarged_table(Bank(spark, input_dir), outputs, export_dir)
    )

    def fit_and_save(model_name: str) -> tuple:
        if model_name == "logistic":
            model = build_pipeline(model_name, APPLICATION_FEATURES).fit(
                train_df.filter("source = 'loan'")
            )
        else:
            model = build_augmented_pipeline(model_name).fit(train_df)
        save_model(model, outputs.folder, model_name)
        return describe_model(model)[:3]

    summary_rows = map_concurrently(spark, fit_and_save, MODELS)
    return create_local_df(
        spark, summary_rows, "model string, features array<string>, setting double"
    )


def apply_saved_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Score applications with the models that ``save_models`` wrote to ``export_dir``, without retraining.

    Applications are read from the two raw files in ``delivery_dir`` if given, otherwise from the input tables.
    """
    return _scores(
        complete_applications(Bank(spark, input_dir), delivery_dir),
        export_dir,
        Outputs(spark, output_dir),
    )


def score_with_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the three models, then reload them to score test loans and applications."""
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    save_task = partial(save_models, spark, input_dir, outputs.folder)
    _, applications_df = run_concurrently(
        spark, save_task, partial(complete_applications, bank)
    )
    augmented_df = enlarged_table(bank, outputs, outputs.folder)
    return _scores(
        with_test_loans(applications_df, augmented_df), outputs.folder, outputs
    )


def _scores(rows: DataFrame, model_dir: str, outputs: Outputs) -> DataFrame:
    def load_and_score(model_name: str) -> DataFrame:
        model = load_model(model_dir, model_name)
        columns = (
            "source",
            "loan_id",
            "status",
            f"{literal(describe_model(model).setting)} AS setting",
            "p_default",
        )
        scored_df = checkpoint(
            model.transform(rows).selectExpr(f"'{model_name}' AS model", *columns)
        )
        outputs.export(
            f"{model_name}_scores",
            format_submission(scored_df.filter("source = 'application'")),
        )
        return scored_df

    return union_all(map_concurrently(outputs.spark, load_and_score, MODELS))
