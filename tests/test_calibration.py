"""Tests for calibration metrics and probability calibration (Platt scaling)."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel

from creditloom.models.calibration import SMOOTHING, Calibration
from creditloom.models.network import NetworkModel, tune_network
from creditloom.operators.features import MODEL_FEATURES
from creditloom.operators.metrics import calibration_errors, reliability
from creditloom.operators.sampling import held_out_rows, train_rows
from creditloom.pipelines.calibration import calibrated
from creditloom.pipelines.tuning import SearchSpace
from creditloom.pipelines.units import describe_model, load_model
from creditloom.plans import final_models
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.runtime import checkpoint, create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_pandas, read_export
from tests.made_up_bank import AXES

SCORES_SCHEMA = "p_paid double, status int"


def reference_platt_scaling(scores, status, eval_scores):
    logits, eval_scores = (
        np.log((p + SMOOTHING) / (1 - p + SMOOTHING))[:, None]
        for p in map(np.asarray, (scores, eval_scores))
    )
    return brute_force.logistic(logits, status, eval_scores, c=1, balanced=False)


def test_reliability_bins_include_lower_edge(spark):
    scored = create_local_df(
        spark,
        [(0.0, 1), (0.25, 0), (0.5, 1), (0.5, 0), (1.0, 1), (None, 1), (0.9, None)],
        SCORES_SCHEMA,
    )
    reliability_df = reliability(scored, bands=2)
    log_loss_sums = -np.log([1e-12 * 0.75, 0.25])
    expected = [
        (1, 2, 0.125, 0.5, 17 / 32, log_loss_sums[0] / 2),
        (2, 3, 2 / 3, 2 / 3, 1 / 6, log_loss_sums[1] / 3),
    ]
    assert_allclose(to_sorted_pandas(reliability_df, "band"), expected)
    assert_allclose(
        calibration_errors(reliability_df).first(),
        (5, 0.45, 0.6, 25 / 80, log_loss_sums.sum() / 5, 0.15),
    )


def test_calibration_recovers_true_probabilities(spark, draw):
    log_odds = draw.normal(1.5, 1.5, size=8_000)
    scores = brute_force.sigmoid(log_odds / 2 - 1)
    true_probabilities = brute_force.sigmoid(log_odds)
    status = (draw.random(len(scores)) < true_probabilities).astype(int)
    scored = create_local_df(
        spark,
        [*zip(scores, status), (0.0, None), (1.0, None), (None, 1)],
        SCORES_SCHEMA,
    )
    result = to_sorted_pandas(
        Calibration.fit(scored).apply(scored.selectExpr("*", "p_paid AS raw")), "raw"
    )
    assert_allclose(
        result.p_paid, reference_platt_scaling(scores, status, result.raw), atol=1e-9
    )
    assert np.abs(result.p_paid[1:-2] - np.sort(true_probabilities)).max() < 0.03
    assert (np.diff(result.p_paid[:-1]) > 0).all()
    assert_allclose(result.p_default, 1 - result.p_paid, atol=1e-12)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], [0.0, 0.3]),
        ([(0.2, 1), (0.9, 1)], [0.0, 0.3]),
        ([(0.1, 1), (0.2, 1), (0.3, 1), (0.9, 0)], [0.75, 0.75]),
        ([(1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)], [0.75, 0.75]),
    ],
    ids=["no rows", "one class", "reversed", "constant"],
)
def test_degenerate_inputs_fall_back_to_identity_or_base_rate(spark, rows, expected):
    calibration = Calibration.fit(create_local_df(spark, rows, SCORES_SCHEMA))
    result = calibration.apply(
        create_local_df(spark, [(0.0, 0), (0.3, 1)], SCORES_SCHEMA)
    )
    assert_allclose(to_sorted_pandas(result, "status").p_paid, expected)


def test_mllib_classifier_is_calibrated_saved_and_reloaded(ring, tmp_path):
    search = SearchSpace.of("boosting", AXES, [1])
    search.pipeline.getStages()[-1].setParams(maxDepth=2, maxIter=4)
    model = calibrated(
        search.pipeline.fit(train_rows(ring).where("NOT validation")),
        ring.where("validation"),
    )
    model.save(str(tmp_path / "model"))
    columns = ["loan_id", "validation", "status", "raw_p_paid", "p_paid"]
    scored = PipelineModel.load(str(tmp_path / "model")).transform(ring).select(columns)
    assert_same_rows(scored, model.transform(ring).select(columns))
    scored = to_sorted_pandas(scored, "loan_id")
    val_scores = scored[scored.validation]
    assert_allclose(
        scored.p_paid,
        reference_platt_scaling(
            val_scores.raw_p_paid, val_scores.status, scored.raw_p_paid
        ),
        atol=1e-9,
    )


def test_network_calibration_is_not_biased_by_pseudo_labels(
    spark, loans_at, draw, tmp_path
):
    points = draw.normal(size=(6_000, 3))
    is_observed = np.arange(6_000) < 3_000
    # The pseudo-labels mark half of the rows as unpaid, while the true rate is about one in six.
    status = np.where(
        is_observed, points[:, 0] + draw.normal(0, 0.4, 6_000) > -1, points[:, 0] > 0
    )
    loans_df = checkpoint(
        loans_at(points, status).where(
            "loan_id < 3000 OR (split = 'train' AND NOT validation)"
        )
    )
    model = tune_network(
        train_rows(loans_df),
        AXES,
        widths=[4],
        steps_per_fit=15,
        observed="loan_id < 3000",
    )
    scored = to_sorted_pandas(model.score(held_out_rows(loans_df)), "loan_id")
    assert scored.p_paid.mean() == pytest.approx(scored.status.mean(), abs=0.02)
    assert (
        model.trials[0].accuracy
        > max(model.always_paid, model.trials[0].raw_accuracy) + 0.03
    )
    model.save(spark, str(tmp_path))
    assert_same_rows(
        NetworkModel.load(spark, str(tmp_path)).score(loans_df), model.score(loans_df)
    )


def test_saved_models_are_calibrated_on_validation_set_and_generalize_to_test_set(
    spark, data_dir, tmp_path
):
    table_dir = f"{data_dir}/sf0.1"
    scored = to_sorted_pandas(
        final_models.calibrate_models(spark, table_dir, str(tmp_path)), "loan_id"
    )
    validation_df = labelled_loans(
        Bank(spark, table_dir).loan_features(), MODEL_FEATURES
    ).where("validation")
    assert set(scored.model) == set(final_models.NEED_CALIBRATION) and set(
        scored.source
    ) == {"test", "application"}
    for family, rows in scored.groupby("model"):
        model = load_model(str(tmp_path), f"calibrated_{family}")
        assert describe_model(model)[:2] == (family, MODEL_FEATURES)
        val_scores = to_sorted_pandas(model.transform(validation_df), "loan_id")
        assert_allclose(
            rows.p_paid,
            reference_platt_scaling(
                val_scores.raw_p_paid, val_scores.status, rows.raw_p_paid
            ),
            atol=1e-6,
        )

    errors = read_export(tmp_path / "reports/calibration_errors").set_index(
        ["scores", "model"]
    )
    assert (
        errors.gap["calibrated"].max() < 0.05
        and errors.gap["raw"][["logistic", "tree"]].min() > 0.1
    )
    test_scores = scored.dropna()
    brier_scores = (
        ((test_scores.p_paid - test_scores.status) ** 2)
        .groupby(test_scores.model)
        .mean()
    )
    assert_allclose(errors.brier["calibrated"][brier_scores.index], brier_scores)
