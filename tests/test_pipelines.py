"""Tests for saving and reloading models as ``pyspark.ml`` pipelines and using them to score new batches."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml import Pipeline, PipelineModel

import creditloom
from creditloom.operators.features import APPLICATION_FEATURES, MODEL_FEATURES
from creditloom.operators.sampling import held_out_rows, train_rows
from creditloom.pipelines.units import MODEL_FAMILIES, describe_model, build_pipeline
from creditloom.plans import (
    features_sql,
    final_models,
    saved_models,
    scoring,
    self_training,
)
from creditloom.plans.bank import Bank
from creditloom.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_pandas, read_export, run_sql
from tests.made_up_bank import AXES, write_bank

HYPERPARAMS_BY_FAMILY = {"logistic": 1, "knn": 7, "tree": 6, "forest": 9, "network": 30}
JOBS_BY_FAMILY = {
    "knn": (self_training.train_knn, "k"),
    "network": (self_training.train_neural_net, "width"),
}


def assert_exported(export_dir, rows):
    assert_array_equal(
        read_export(export_dir).sort_values("Id")[["Id", "Predicted"]],
        rows[["loan_id", "p_default"]],
    )


def read_all_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def write_standalone_delivery(spark, bank_dir, delivery_dir):
    for name in ("trans_comp", "loan_comp", "disp"):
        read_table(spark, bank_dir, name).write.parquet(
            f"{delivery_dir}/{name}.parquet"
        )
    return str(delivery_dir)


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_reloaded_pipeline_gives_same_scores_on_arbitrary_input(ring, tmp_path, family):
    build_pipeline(
        family,
        AXES,
        **{MODEL_FAMILIES[family][0].SETTING: HYPERPARAMS_BY_FAMILY[family]},
    ).save(str(tmp_path / "recipe"))
    fitted = Pipeline.load(str(tmp_path / "recipe")).fit(train_rows(ring))
    fitted.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert describe_model(reloaded)[:3] == (family, AXES, HYPERPARAMS_BY_FAMILY[family])

    # Scoring needs no label or unique key, tolerates null features and passes extra columns through.
    input_df = held_out_rows(ring).selectExpr(
        "x", "y", "IF(x > 1, NULL, z) AS z", "7 AS c", "8 AS features", "9 AS leaf"
    )
    scored = reloaded.transform(input_df.union(input_df))
    assert_same_rows(scored.distinct(), fitted.transform(input_df))
    scored = to_sorted_pandas(scored, "x")
    assert len(scored) == 2 * input_df.count() and (
        scored[["c", "features", "leaf"]] == [7, 8, 9]
    ).all(axis=None)
    assert_array_equal(scored.p_paid.isna(), scored.z.isna())
    assert_allclose((scored.p_paid + scored.p_default).dropna(), 1)


def test_scaler_is_fitted_on_training_data_and_does_not_clip(ring):
    train_df = ring.where("abs(x) < 1")
    full_pdf = to_sorted_pandas(ring, "loan_id")
    scored = to_sorted_pandas(
        build_pipeline("logistic", AXES, c=10).fit(train_df).transform(ring), "loan_id"
    )
    assert scored.scaled_x.min() < 0 and scored.scaled_x.max() > 1
    assert_allclose(
        scored.p_paid,
        brute_force.predict_tuned_logistic(
            to_sorted_pandas(train_df, "x"), full_pdf, AXES, 10
        ),
        atol=1e-9,
    )


def test_saved_models_match_standalone_training_jobs(
    spark, bank_dir, tmp_path, narrow_networks
):
    saved_dir = str(tmp_path / "saved")
    result = to_sorted_pandas(
        saved_models.score_with_saved_models(spark, bank_dir, saved_dir), "loan_id"
    )
    by_model_and_source = result.groupby(["model", "source"])
    direct_scores = to_sorted_pandas(
        scoring.score_applications(spark, bank_dir), "loan_id"
    )
    assert_allclose(
        by_model_and_source.get_group(("logistic", "application"))[
            ["loan_id", "setting", "p_default"]
        ],
        direct_scores,
    )
    for name, (job, hyperparam) in JOBS_BY_FAMILY.items():
        expected = to_sorted_pandas(
            job(spark, bank_dir, export_dir=saved_dir), "loan_id"
        )
        actual = by_model_and_source.get_group((name, "test"))
        assert_array_equal(
            actual[["loan_id", "status", "setting"]],
            expected[["loan_id", "status", hyperparam]],
        )
        assert_allclose(actual.p_default, 1 - expected.p_paid, atol=1e-6)

    delivery_dir = write_standalone_delivery(spark, bank_dir, tmp_path / "delivery")
    delivery_scores = to_sorted_pandas(
        saved_models.apply_saved_models(
            spark, delivery_dir, f"{tmp_path}/out", export_dir=saved_dir
        ),
        "loan_id",
    )
    for name, model_scores in delivery_scores.groupby("model"):
        assert_array_equal(
            model_scores.p_default,
            by_model_and_source.get_group((name, "application")).p_default,
        )
        assert_exported(tmp_path / f"out/{name}_scores", model_scores)

    Bank(spark, bank_dir).applications().dropna(
        subset=APPLICATION_FEATURES
    ).write.parquet(f"{tmp_path}/unscaled")
    script = f"""
import sys
sys.path.insert(0, {str(Path(creditloom.__file__).parents[1])!r})
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
PipelineModel.load("saved/models/logistic").transform(spark.read.parquet("unscaled")).write.parquet("scored")
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
    assert_allclose(
        to_sorted_pandas(pq.read_table(tmp_path / "scored"), "loan_id").p_default,
        direct_scores.p_default,
    )


def test_decide_delivery_needs_only_saved_model_artifacts(
    spark, bank_dir, tmp_path, narrow_networks
):
    saved_dir = tmp_path / "saved"
    output_dir = tmp_path / "out"
    result = final_models.score_with_final_model(spark, bank_dir, str(saved_dir))
    files_before = read_all_files(saved_dir / "models")
    delivery_dir = write_standalone_delivery(spark, bank_dir, tmp_path / "delivery")
    for _ in range(2):
        decisions_df = final_models.decide_delivery(
            spark, delivery_dir, str(output_dir), export_dir=str(saved_dir)
        )
    assert_same_rows(decisions_df, result.where("source = 'application'"))
    assert read_all_files(saved_dir / "models") == files_before

    decisions = to_sorted_pandas(decisions_df, "loan_id")
    features_pdf = to_sorted_pandas(
        run_sql(features_sql.APPLICATION_FEATURES, bank_dir), "loan_id"
    )
    assert len(decisions) == read_table(spark, bank_dir, "loan_comp").count()
    expected = (decisions.p_default < 0.5).map({True: "grant", False: "refuse"})
    expected[
        ~decisions.loan_id.isin(
            features_pdf.dropna(subset=APPLICATION_FEATURES).loan_id
        )
    ] = "incomplete"
    expected[~decisions.loan_id.isin(features_pdf.loan_id)] = "no_transactions"
    assert list(decisions.decision) == list(expected) and {
        "grant",
        "incomplete",
        "no_transactions",
    } <= set(expected)
    is_scored = expected.isin(["grant", "refuse"])
    assert_array_equal(decisions.p_default.notna(), is_scored)
    assert_exported(output_dir / "final_scores", decisions[is_scored])
    unscored = to_sorted_pandas(
        pq.read_table(output_dir / "unscored_applications.parquet"), "loan_id"
    )
    assert_array_equal(unscored, decisions[~is_scored][["loan_id", "decision"]])

    report = read_export(saved_dir / "reports/model_selection")
    loans = brute_force.load_labelled_loans(bank_dir, MODEL_FEATURES)
    test_scores, (selected,) = (
        to_sorted_pandas(result.where("source = 'test'"), "loan_id"),
        report[report.chosen].itertuples(),
    )
    assert set(decisions.model) == {selected.model} and list(
        test_scores.loan_id
    ) == list(loans.loan_id[loans.split == "test"])
    assert brute_force.auc(test_scores.status, -test_scores.p_default) == pytest.approx(
        selected.test_auc
    )


def test_decide_delivery_raises_when_no_model_was_selected(spark, tmp_path):
    input_dir = write_bank(tmp_path / "bank")
    assert not final_models.save_final_model(spark, input_dir, str(tmp_path)).count()
    with pytest.raises(LookupError, match="too few loans"):
        final_models.decide_delivery(spark, input_dir, export_dir=str(tmp_path))


@pytest.fixture(scope="module")
def main_scores(spark, data_dir):
    return (
        to_sorted_pandas(
            scoring.score_applications(spark, f"{data_dir}/sf0.1"), "loan_id"
        )
        .set_index("loan_id")
        .p_default
    )


@pytest.mark.parametrize(
    ("job", "floors"),
    [
        (
            saved_models.score_with_saved_models,
            {"logistic": (0.75, 0.999), "knn": (0.6, 0.4), "network": (0.7, 0.4)},
        ),
        (
            final_models.score_with_saved_trees,
            {"tree": (0.55, 0.2), "forest": (0.75, 0.5)},
        ),
        (
            final_models.score_with_final_model,
            dict.fromkeys(MODEL_FAMILIES, (0.75, 0.4)),
        ),
    ],
)
def test_reloaded_models_meet_minimum_auc_and_correlate_with_baseline_scores(
    spark, data_dir, main_scores, tmp_path, narrow_networks, job, floors
):
    for name, model_scores in to_sorted_pandas(
        job(spark, f"{data_dir}/sf0.1", str(tmp_path)), "loan_id"
    ).groupby("model"):
        test_scores = model_scores[model_scores.source == "test"]
        applications = model_scores[model_scores.source == "application"].set_index(
            "loan_id"
        )
        assert (
            len(test_scores) >= 1_000
            and brute_force.auc(test_scores.status, -test_scores.p_default)
            >= floors[name][0]
        )
        assert applications.p_default.corr(main_scores) >= floors[name][1]
    if job is final_models.score_with_final_model:
        auc_by_model = (
            read_export(tmp_path / "reports/model_selection")
            .set_index("model")
            .test_auc
        )
        assert (
            auc_by_model[list(MODEL_FAMILIES)] >= [0.75, 0.6, 0.55, 0.75, 0.7]
        ).all()
