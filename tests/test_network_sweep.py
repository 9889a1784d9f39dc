"""Tests that the network width sweep trains on all rows using a small number of shared Spark jobs."""

from threading import Barrier

import numpy as np
from numpy.testing import assert_allclose
from pyspark.ml.linalg import Vectors

from creditloom.models import network
from creditloom.models.calibration import Calibration
from creditloom.models.layers import MultilayerPerceptron
from creditloom.models.scaling import Scaler
from creditloom.operators.sampling import held_out_rows, train_rows
from creditloom.pipelines.units import build_pipeline
from tests import brute_force
from tests.comparing import to_sorted_pandas
from tests.made_up_bank import AXES


def test_all_widths_train_in_shared_spark_jobs(ring, jobs_run):
    widths, models = range(20, 80, 5), []
    job_count = jobs_run(
        lambda: models.append(
            network.tune_network(train_rows(ring), AXES, widths=widths)
        )
    )
    assert [trial.width for trial in models[0].trials] == list(widths)
    assert all(
        trial.steps >= network.STEPS_PER_FIT and trial.accuracy > 0.95
        for trial in models[0].trials
    )
    assert 0 < job_count < 2 * network.STEPS_PER_FIT


def test_saved_mllib_model_matches_source_network(spark, loans_at, draw, tmp_path):
    mlp = MultilayerPerceptron(3, 9)
    points = draw.normal(size=(50, 3))
    weights = 3 * mlp.initial_weights(1)
    loans = loans_at(points)
    mllib_model = network._build_mllib_model(spark, mlp, weights)
    model = network.NetworkModel(
        Scaler.unchanged(loans, AXES), 9, [network.TrialResult(9, 1)], None, mllib_model
    )
    model.save(spark, str(tmp_path))
    scored = to_sorted_pandas(
        network.NetworkModel.load(spark, str(tmp_path)).score(loans), "loan_id"
    )
    assert_allclose(
        scored.p_paid, 1 / (1 + np.exp(-mlp.log_odds(weights, points))), rtol=1e-9
    )
    assert_allclose(
        scored.p_paid,
        [mllib_model.predictProbability(Vectors.dense(point))[1] for point in points],
        rtol=1e-9,
    )
    assert (
        model.score(loans_at(np.tile(points[:3], (41, 1))))
        .select("p_paid")
        .distinct()
        .count()
        == 3
    )


def test_sharded_fit_covers_all_rows_and_returns_weighted_average_of_shards(
    ring, monkeypatch
):
    monkeypatch.setattr(network, "ROWS_PER_SHARD", 600)
    monkeypatch.setattr(network, "FAN_IN", 2)
    mlp = MultilayerPerceptron(3, 6)
    rows = to_sorted_pandas(ring, "loan_id")[["status", *AXES]].to_numpy(np.float32)[
        :2_998
    ]
    values_expr = f"cast(array({', '.join(AXES)}) AS array<float>) AS values"
    dataset = network._ShardedDataset(
        ring.where("loan_id < 2998").selectExpr(
            "status", values_expr, "loan_id AS hash"
        ),
        2_998,
        3,
    )
    (result,) = dataset.fit({6: mlp.initial_weights(1)}, 5)
    shard_weights = [
        mlp.fitted(mlp.initial_weights(1), rows[shard::5].copy(), 5).weights
        for shard in range(5)
    ]
    assert result["rows"] == 2_998
    expected = np.average(shard_weights, 0, [600, 600, 600, 599, 599])
    assert_allclose(np.frombuffer(result["weights"], np.float32), expected, atol=1e-5)


def test_network_pipeline_trains_on_multiple_shards(ring, narrow_networks, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_SHARD", 400)
    model = build_pipeline("network", AXES).fit(train_rows(ring))
    scored = to_sorted_pandas(model.transform(held_out_rows(ring)), "loan_id")
    assert brute_force.auc(scored.status, scored.p_paid) > 0.97


def test_width_groups_train_concurrently_and_match_single_group_results(
    ring, monkeypatch
):
    original_train = network._train
    barrier = Barrier(2, timeout=60)

    def train_after_barrier(*args, **kwargs):
        barrier.wait()
        return original_train(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(network, "_train", train_after_barrier)
        trials = network.tune_network(train_rows(ring), AXES, widths=[20, 30]).trials
    monkeypatch.setattr(network, "TEAMS", 1)
    assert_allclose(
        network.tune_network(train_rows(ring), AXES, widths=[20, 30]).trials,
        trials,
        rtol=1e-6,
    )


def test_batched_calibration_shares_jobs_and_matches_per_width_calibration(
    ring, jobs_run
):
    widths, results = range(12), []
    probability_exprs = (
        f"1 / (1 + exp(({width} - 0.5) * (hypot(x, y) + z / 2 - 1.1))) AS `{width}`"
        for width in widths
    )
    scores = ring.selectExpr("status", *probability_exprs)
    trials = [network.TrialResult(width) for width in widths]
    batched_job_count = jobs_run(
        lambda: results.extend(network._calibrate_trials(trials, scores, scores))
    )
    assert batched_job_count < 2 * jobs_run(
        lambda: network._calibrate_trials(trials[1:2], scores, scores)
    )
    assert results[0][1].slope == 0
    for trial, calibration in results[::11]:
        trial_scores = scores.selectExpr("status", f"`{trial.width}` AS p_paid")
        assert_allclose(calibration, Calibration.fit(trial_scores), rtol=1e-8)
        calibrated = calibration.apply(trial_scores).toPandas()
        assert_allclose(
            trial.accuracy, ((calibrated.p_paid > 0.5) == calibrated.status).mean()
        )
        assert_allclose(
            trial.loss,
            -np.log(
                np.where(calibrated.status, calibrated.p_paid, calibrated.p_default)
            ).mean(),
        )
