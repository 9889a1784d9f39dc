"""Tests for model persistence, model selection and yearly backtesting."""

import csv

from numpy.testing import assert_allclose, assert_array_equal

from creditloom.operators.features import (
    APPLICATION_FEATURES,
    BASELINE_FEATURES,
    MODEL_FEATURES,
)
from creditloom.plans import features_sql, final_models, monitoring, self_training
from creditloom.plans.bank_sql import WITH_BANK
from creditloom.sources.tables import read_table
from tests import brute_force
from tests.comparing import to_sorted_pandas, read_export, run_sql


def application_ids(bank_dir):
    applications = to_sorted_pandas(
        run_sql(features_sql.APPLICATION_FEATURES, bank_dir), "loan_id"
    )
    return applications.dropna(subset=APPLICATION_FEATURES).loan_id


def test_saved_trees_score_new_batch_without_training_data(spark, bank_dir, tmp_path):
    export_dir = str(tmp_path / "saved")
    result = to_sorted_pandas(
        final_models.score_with_saved_trees(spark, bank_dir, export_dir),
        "model",
        "loan_id",
    )
    retrained = to_sorted_pandas(
        self_training.train_random_forest(spark, bank_dir, export_dir=export_dir),
        "loan_id",
    )
    assert_allclose(
        result.query("model == 'forest' and source == 'test'").p_default,
        1 - retrained.p_paid,
    )

    read_table(spark, bank_dir, "disp").write.parquet(f"{tmp_path}/disp.parquet")
    for name in ("trans_comp", "loan_comp"):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            table = read_table(spark, bank_dir, name)
            csv.writer(file, delimiter=";").writerows([table.columns, *table.collect()])
    folder = str(tmp_path)
    scores_df = final_models.score_delivery(
        spark, folder, f"{folder}/out", export_dir=export_dir, delivery_dir=folder
    )
    for model, rows in to_sorted_pandas(scores_df, "loan_id").groupby("model"):
        assert_array_equal(rows.loan_id, application_ids(bank_dir))
        assert_allclose(
            rows.p_default,
            result[
                (result.model == model) & (result.source == "application")
            ].p_default,
        )
        exported = read_export(tmp_path / f"out/{model}_scores").sort_values("Id")
        assert_array_equal(exported, rows[["loan_id", "p_default"]])


def test_selects_and_saves_model_with_best_validation_auc(
    spark, bank_dir, tmp_path, narrow_networks
):
    result = to_sorted_pandas(
        final_models.select_final_model(spark, bank_dir, str(tmp_path)), "loan_id"
    )
    loans = brute_force.load_labelled_loans(bank_dir, MODEL_FEATURES)
    by_model = result[result.source == "validation"].groupby("model")
    validation = {
        name: by_model.get_group(name) for name in final_models.MODEL_FAMILIES
    }
    auc_by_model = {
        name: brute_force.auc(rows.status, rows.p_paid)
        for name, rows in validation.items()
    }
    best_model = max(auc_by_model, key=auc_by_model.get)
    assert_allclose(result.validation_auc, result.model.map(auc_by_model))
    assert_array_equal(result.chosen, result.model == best_model)
    assert (result.source == "test").sum() == 5 * (loans.split == "test").sum()

    report = read_export(tmp_path / "reports/model_selection").set_index("model")
    train = loans[(loans.split == "train") & ~loans.validation]
    c = float(report.setting["logistic"].split()[-1])
    expected = brute_force.predict_tuned_logistic(
        train, loans[loans.validation], MODEL_FEATURES, c
    )
    assert_allclose(validation["logistic"].p_paid, expected, atol=1e-8)

    applications = result[result.source == "application"]
    exported = read_export(tmp_path / "final_scores").sort_values("Id")
    assert applications.chosen.all() and list(exported.Id) == list(
        application_ids(bank_dir)
    )
    assert_allclose(exported.Predicted, 1 - applications.p_paid)
    unscaled_df = spark.createDataFrame(
        loans[loans.validation][["loan_id", "status", *MODEL_FEATURES]]
    )
    reloaded = to_sorted_pandas(
        final_models.load_final_model(spark, str(tmp_path)).transform(unscaled_df),
        "loan_id",
    )
    assert_allclose(reloaded.p_paid, validation[best_model].p_paid, atol=1e-6)


def test_backtest_scores_each_year_with_model_trained_on_prior_years(
    spark, bank_dir, tmp_path
):
    sql = f"""{WITH_BANK} SELECT known.*, amount_loan, duration, year(grant_day) AS grant_year
        FROM ({features_sql.POINT_IN_TIME_FEATURES}) known JOIN loans USING (loan_id)"""
    loans = to_sorted_pandas(run_sql(sql, bank_dir), "loan_id").dropna(
        subset=[*BASELINE_FEATURES, "status"]
    )
    result = to_sorted_pandas(
        monitoring.backtest_by_year(spark, bank_dir, str(tmp_path)), "loan_id"
    )
    assert_array_equal(
        result[["loan_id", "grant_year"]], loans[["loan_id", "grant_year"]]
    )
    for year, rows in result.groupby("grant_year"):
        train, test = loans[loans.grant_year < year], loans[loans.grant_year == year]
        assert set(rows.train_loans) == {len(train)} and rows.p_paid.isna().all() == (
            train.status.nunique() < 2
        )
        if train.status.nunique() == 2:
            x_train, x_test = (
                brute_force.standardise(subset, train, BASELINE_FEATURES)
                for subset in (train, test)
            )
            assert_allclose(
                rows.p_paid,
                brute_force.logistic(x_train, train.status, x_test, 1, balanced=False),
                atol=1e-8,
            )
    metrics = read_export(tmp_path / "reports/backtest_metrics")
    assert set(metrics.grant_year) == set(result.dropna().grant_year) != set()
