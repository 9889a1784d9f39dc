"""Self-training: a teacher model pseudo-labels the offers, and student models train on loans and offers together.

The ``train_*`` jobs read the augmented dataset (``enlarged_table``) that ``self_training`` wrote to ``export_dir``,
or build and export it themselves.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.labels import predicted_status
from creditloom.models.logistic import tune_logistic
from creditloom.models.trees import decision_tree, random_forest
from creditloom.operators import features, statistics
from creditloom.operators.features import LOAN_MEASURES, MODEL_FEATURES
from creditloom.operators.offers import loan_offers
from creditloom.operators.sampling import held_out_rows, train_rows
from creditloom.operators.tabulation import class_balance, crosstab
from creditloom.pipelines.classifiers import Scorer
from creditloom.pipelines.units import describe_model, build_pipeline, save_model
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.exports import read_or_create_export
from creditloom.plans.reports import report_ranking
from creditloom.runtime import checkpoint, run_concurrently
from creditloom.sources.outputs import Outputs

# An offer uses its account ID as its loan_id, which can collide with a real loan's, so source is part of the key.
ENLARGED_KEY = ["loan_id", "source"]


class TeacherModel:
    """The main ``model`` trained on real ``loans``, and the ``offers`` it pseudo-labels, built from one ledger scan."""

    def __init__(self, bank: Bank):
        accounts_df = checkpoint(bank.accounts())
        self.loan_features = features.loan_features(accounts_df, bank.loans())
        self.loans = labelled_loans(self.loan_features, MODEL_FEATURES)
        self.model = tune_logistic(train_rows(self.loans), MODEL_FEATURES)
        self.offers = self.model.score(
            loan_offers(accounts_df, bank.loans())
        ).withColumn("status", predicted_status())

    def enlarged_table(self) -> DataFrame:
        """Union loans and pseudo-labelled offers. Offers go in the train split, so evaluation uses only real loans."""
        loans_df = self.loans.selectExpr(
            "'loan' AS source",
            "loan_id",
            "split",
            "validation",
            "status",
            *MODEL_FEATURES,
        )
        offers_df = self.offers.selectExpr(
            "'offer' AS source",
            "loan_id",
            "'train' AS split",
            "false AS validation",
            "status",
            *MODEL_FEATURES,
        )
        return loans_df.unionByName(offers_df)


def label_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pseudo-label each proposed offer with the teacher model and export the result."""
    offers_df = Outputs(spark, output_dir).export(
        "labelled_offers", TeacherModel(Bank(spark, input_dir)).offers
    )
    return offers_df.select(
        "account_id", "amount_loan", "duration", "c", "p_paid", "status"
    )


def self_training(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: build features, train the teacher, pseudo-label offers, train the student and write reports."""
    outputs = Outputs(spark, output_dir)
    first = TeacherModel(Bank(spark, input_dir))
    scored_df, *_ = run_concurrently(
        spark,
        partial(_train_student_model, outputs, first),
        partial(_report_loan_statistics, outputs, first.loan_features),
        partial(outputs.export, "labelled_offers", first.offers),
    )
    return scored_df.select(
        "source", "loan_id", "split", "status", "p_first", "c", "p_second"
    )


def train_knn(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Tune a k-NN classifier on the augmented dataset, save it and evaluate it on the test loans."""
    model, scored_df = _tune_and_evaluate(
        "knn", "knn", Bank(spark, input_dir), Outputs(spark, output_dir), export_dir
    )
    return _with_prediction(
        scored_df.selectExpr("loan_id", "status", f"{model.k} AS k", "p_paid")
    )


def train_decision_tree(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Train an unpruned decision tree on the augmented dataset and evaluate it on the test loans."""
    outputs = Outputs(spark, output_dir)
    augmented_df = enlarged_table(Bank(spark, input_dir), outputs, export_dir)
    scored_df = checkpoint(
        decision_tree(filter_labelled_train_rows(augmented_df), MODEL_FEATURES).score(
            augmented_df
        )
    )
    report_ranking(outputs, "decision_tree", held_out_rows(scored_df))
    return _with_prediction(
        scored_df.select("source", "loan_id", "split", "status", "leaf", "p_paid")
    )


def train_random_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Train a 500-tree random forest on the augmented dataset and evaluate it on the test loans."""
    outputs = Outputs(spark, output_dir)
    augmented_df = enlarged_table(Bank(spark, input_dir), outputs, export_dir)
    forest = random_forest(
        filter_labelled_train_rows(augmented_df), MODEL_FEATURES, ENLARGED_KEY
    )
    scored_df = checkpoint(forest.score(held_out_rows(augmented_df)))
    report_ranking(outputs, "random_forest", scored_df)
    return _with_prediction(scored_df.select("loan_id", "status", "p_paid"))


def train_neural_net(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Tune a two-layer neural network's width on the augmented dataset, save it and evaluate it on the test loans."""
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    model, scored_df = _tune_and_evaluate(
        "network", "neural_net", bank, outputs, export_dir
    )
    return _with_prediction(
        scored_df.selectExpr("loan_id", "status", f"{model.width} AS width", "p_paid")
    )


def enlarged_table(bank: Bank, outputs: Outputs, export_dir: str | None) -> DataFrame:
    """Return the loans and pseudo-labelled offers as exported by ``self_training``, checkpointed for reuse."""
    return checkpoint(
        read_or_create_export(
            "enlarged_table",
            lambda: TeacherModel(bank).enlarged_table(),
            outputs,
            export_dir,
        )
    )


def filter_labelled_train_rows(rows: DataFrame) -> DataFrame:
    """Return the augmented dataset's training rows, excluding offers that the teacher model could not label."""
    return train_rows(rows).filter("status IS NOT NULL")


def build_augmented_pipeline(family: str) -> Pipeline:
    """Build a model family's pipeline for the augmented dataset.

    The class-balanced teacher labels offers as unpaid at a far higher rate than is observed in real loans,
    so the neural network is calibrated on real loans only.
    """
    params = {"observed": "source = 'loan'"} if family == "network" else {}
    return build_pipeline(family, MODEL_FEATURES, keys=ENLARGED_KEY, **params)


def _tune_and_evaluate(
    family: str, report_name: str, bank: Bank, outputs: Outputs, export_dir: str | None
) -> tuple[Scorer, DataFrame]:
    """Fit the family's pipeline, save it to ``models/<family>``, and return its scorer and the scored test loans."""
    augmented_df = enlarged_table(bank, outputs, export_dir)
    model = build_augmented_pipeline(family).fit(
        filter_labelled_train_rows(augmented_df)
    )
    scorer = describe_model(model).scorer
    scored_df = checkpoint(model.transform(held_out_rows(augmented_df)))
    run_concurrently(
        bank.spark,
        partial(save_model, model, outputs.folder, family),
        partial(
            outputs.report, f"{report_name}_tuning", scorer.tuning_report(bank.spark)
        ),
        partial(report_ranking, outputs, report_name, scored_df),
    )
    return scorer, scored_df


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("predicted", predicted_status())


def _train_student_model(outputs: Outputs, first: TeacherModel) -> DataFrame:
    augmented_df = checkpoint(first.enlarged_table())

    def train_and_evaluate() -> DataFrame:
        student_model = tune_logistic(
            train_rows(augmented_df).filter("status IS NOT NULL"),
            MODEL_FEATURES,
            ENLARGED_KEY,
        )
        scored_df = student_model.score(
            first.model.score(augmented_df).withColumnRenamed("p_paid", "p_first")
        )
        scored_df = scored_df.withColumnRenamed("p_paid", "p_second")
        unpivot_expr = (
            "stack(2, 'first', p_first, 'second', p_second) AS (model, p_paid)"
        )
        held_out_df = held_out_rows(scored_df).selectExpr("status", unpivot_expr)
        run_concurrently(
            outputs.spark,
            partial(
                student_model.save,
                outputs.spark,
                outputs.path("models/self_trained_model"),
            ),
            partial(
                report_ranking, outputs, "self_training", held_out_df, by=["model"]
            ),
        )
        return scored_df

    return run_concurrently(
        outputs.spark,
        train_and_evaluate,
        partial(outputs.export, "enlarged_table", augmented_df),
        partial(outputs.report, "enlarged_class_balance", class_balance(augmented_df)),
    )[0]


def _report_loan_statistics(outputs: Outputs, loan_features: DataFrame) -> None:
    loans_df = checkpoint(loan_features)

    def report_rank_correlations() -> None:
        spearman_df = statistics.spearman_matrix(loans_df, "loan_id", LOAN_MEASURES)
        outputs.reports(
            {
                "spearman_matrix": spearman_df,
                "extreme_correlation_pairs": statistics.extreme_correlations(
                    spearman_df
                ),
            }
        )

    run_concurrently(
        outputs.spark,
        report_rank_correlations,
        lambda: outputs.report(
            "pearson_matrix",
            statistics.pearson_matrix(loans_df, sorted([*LOAN_MEASURES, "status"])),
        ),
        lambda: outputs.report(
            "status_correlations", statistics.correlation_tests(loans_df, LOAN_MEASURES)
        ),
        lambda: outputs.report(
            "chi_square_tests", statistics.chi_square_tests(crosstab(loans_df, "disp"))
        ),
        partial(outputs.export, "loan_features", loans_df),
        partial(outputs.export, "model_table", features.model_table(loans_df)),
    )
