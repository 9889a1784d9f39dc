"""Check the training, scoring and comparison jobs against single-machine reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from creditloom.models.knn import K_GRID
from creditloom.models.logistic import C_GRID, LogisticModel
from creditloom.models.network import WIDTHS
from creditloom.operators.features import (
    APPLICATION_FEATURES,
    BASELINE_FEATURES,
    COMPARISON_FEATURES,
    MODEL_FEATURES,
)
from creditloom.plans import (
    comparison,
    features_sql,
    scoring,
    self_training,
    streams,
    training,
)
from creditloom.plans.bank import Bank
from creditloom.plans.bank_sql import WITH_BANK
from creditloom.plans.transaction_model import (
    TRANSACTION_FEATURES,
    train_on_transactions,
)
from creditloom.sources.outputs import Outputs
from tests import brute_force
from tests.comparing import to_sorted_pandas, read_export, run_sql


def split(rows):
    return rows[rows.split == "train"], rows[rows.split == "test"]


def assert_matches_reference_logistic(p_paid, rows, c, fitted_on):
    assert_allclose(
        p_paid,
        brute_force.predict_tuned_logistic(
            split(fitted_on)[0], rows, MODEL_FEATURES, c
        ),
        atol=1e-8,
    )


@pytest.fixture(scope="session")
def loans(bank_dir):
    return brute_force.load_labelled_loans(bank_dir, MODEL_FEATURES)


@pytest.fixture(scope="session")
def applications(bank_dir):
    return to_sorted_pandas(
        run_sql(features_sql.APPLICATION_FEATURES, bank_dir), "loan_id"
    )


@pytest.fixture(scope="session")
def self_trained(spark, bank_dir, tmp_path_factory):
    """Run the self-training job and return its result and output directory."""
    output_dir = tmp_path_factory.mktemp("self_training")
    return (
        to_sorted_pandas(
            self_training.self_training(spark, bank_dir, str(output_dir)),
            "loan_id",
            "source",
        ),
        output_dir,
    )


@pytest.fixture(scope="session")
def enlarged(self_trained):
    return read_export(self_trained[1] / "enlarged_table").sort_values(
        ["loan_id", "source"], ignore_index=True
    )


def test_default_model_matches_reference_at_best_c(spark, bank_dir, loans, tmp_path):
    result = to_sorted_pandas(
        training.train_default_model(spark, bank_dir, str(tmp_path)), "loan_id"
    )
    (c,) = result.c.unique()
    assert_array_equal(
        result[["loan_id", "split", "status"]], loans[["loan_id", "split", "status"]]
    )
    assert_matches_reference_logistic(result.p_paid, loans, c, fitted_on=loans)

    tuning = read_export(tmp_path / "reports/default_model_tuning").sort_values(
        "c", ignore_index=True
    )
    assert tuple(tuning.c) == C_GRID
    assert (
        c
        == tuning.c[tuning.accuracy.idxmax()]
        == LogisticModel.load(spark, f"{tmp_path}/models/default_model").c
    )
    holdout = split(result)[1]
    metrics = read_export(tmp_path / "reports/default_model_metrics")
    assert_allclose(metrics.auc, brute_force.auc(holdout.status, holdout.p_paid))
    assert (
        len(read_export(tmp_path / "reports/default_model_roc_curve"))
        == holdout.p_paid.nunique()
    )


def test_offers_are_pseudo_labelled_by_default_model(spark, bank_dir, loans, tmp_path):
    result = to_sorted_pandas(
        self_training.label_offers(spark, bank_dir, str(tmp_path)), "account_id"
    )
    offers = to_sorted_pandas(run_sql(features_sql.LOAN_OFFERS, bank_dir), "account_id")
    assert_array_equal(result.account_id, offers.account_id)
    assert_matches_reference_logistic(
        result.p_paid, offers, result.c[0], fitted_on=loans
    )
    assert_array_equal(result.status, result.p_paid > 0.5)
    assert {*MODEL_FEATURES, "status"} <= set(
        read_export(tmp_path / "labelled_offers").columns
    )


@pytest.mark.parametrize(
    "job", [scoring.score_applications, streams.stream_application_scores]
)
def test_application_default_probabilities_match_reference(
    spark, bank_dir, loans, applications, job
):
    result = to_sorted_pandas(job(spark, bank_dir), "loan_id")
    complete = applications.dropna(subset=APPLICATION_FEATURES)
    assert_array_equal(result.loan_id, complete.loan_id)
    p_paid = brute_force.predict_tuned_logistic(
        split(loans)[0], complete, APPLICATION_FEATURES, result.c[0]
    )
    assert_allclose(result.p_default, 1 - p_paid, atol=1e-8)


def test_applications_can_be_scored_from_existing_export(
    spark, bank_dir, self_trained, tmp_path
):
    result = to_sorted_pandas(
        scoring.score_applications(
            spark, bank_dir, str(tmp_path), str(self_trained[1])
        ),
        "loan_id",
    )
    assert not (tmp_path / "model_table").exists()
    exported = read_export(tmp_path / "application_scores").sort_values("Id")
    assert_array_equal(exported[["Id", "Predicted"]], result[["loan_id", "p_default"]])


def test_scenarios_are_scored_with_account_features(spark, bank_dir, loans):
    result = to_sorted_pandas(scoring.score_what_if(spark, bank_dir), "scenario_id")
    sql = f"""SELECT *, (account_id IN (SELECT account_id FROM disp WHERE disp_type = 'DISPONENT'))::INT AS disp
        FROM loan_scenarios JOIN ({features_sql.ACCOUNT_FEATURES}) USING (account_id)"""
    scenarios = to_sorted_pandas(run_sql(sql, bank_dir), "scenario_id")
    assert_allclose(
        result[["scenario_id", *MODEL_FEATURES]],
        scenarios[["scenario_id", *MODEL_FEATURES]],
    )
    assert_matches_reference_logistic(
        result.p_paid, scenarios, result.c[0], fitted_on=loans
    )


def test_baseline_models_score_loans_and_applications(
    spark, bank_dir, applications, tmp_path
):
    loans = brute_force.load_labelled_loans(bank_dir, BASELINE_FEATURES)
    train = split(loans)[0]
    x_train, x_all = (
        brute_force.standardise(rows, train, BASELINE_FEATURES)
        for rows in (
            train,
            pd.concat([loans, applications.dropna(subset=BASELINE_FEATURES)]),
        )
    )
    scores = to_sorted_pandas(
        scoring.score_two_models(spark, bank_dir, str(tmp_path)), "loan_id"
    )
    for name, job, expected in [
        (
            "logistic",
            training.logistic_plain,
            brute_force.logistic(x_train, train.status, x_all, 1, balanced=False),
        ),
        (
            "naive_bayes",
            training.naive_bayes_scaled,
            brute_force.naive_bayes(x_train, train.status, x_all, sample=False),
        ),
    ]:
        assert_allclose(
            to_sorted_pandas(job(spark, bank_dir), "loan_id").p_paid,
            expected[: len(loans)],
            rtol=1e-8,
            atol=1e-12,
        )
        assert_allclose(
            scores[scores.model == name].p_default,
            1 - expected[len(loans) :],
            atol=1e-9,
        )
        assert list(read_export(tmp_path / f"{name}_scores").columns) == [
            "Id",
            "Predicted",
        ]
        assert len(read_export(tmp_path / f"reports/{name}_per_class")) == 4


def test_unscaled_naive_bayes_uses_sample_variances(spark, bank_dir):
    loans = brute_force.load_labelled_loans(bank_dir, COMPARISON_FEATURES)
    x = loans[COMPARISON_FEATURES].to_numpy(float)
    is_train = loans.split == "train"
    expected = brute_force.naive_bayes(
        x[is_train], loans.status[is_train], x, sample=True
    )
    result = to_sorted_pandas(training.naive_bayes_unscaled(spark, bank_dir), "loan_id")
    assert_allclose(result.p_paid, expected, rtol=1e-8, atol=1e-12)


def neighbour_votes(queries, candidates, train, k, features=MODEL_FEATURES):
    scaled = (
        brute_force.minmax(rows, train, features) for rows in (queries, candidates)
    )
    indices, distances = brute_force.nearest(*scaled, k)
    return candidates.status.to_numpy()[indices], distances


def count_correct_by_k(train):
    validation = train[train.validation]
    votes, _ = neighbour_votes(validation, train[~train.validation], train, max(K_GRID))
    return [
        ((votes[:, :k].mean(axis=1) > 0.5) == validation.status).sum() for k in K_GRID
    ]


def test_exact_and_approximate_knn_match_brute_force(spark, bank_dir, loans):
    train, holdout = split(loans)
    votes, distances = neighbour_votes(holdout, train, train, 5)
    result = to_sorted_pandas(training.knn_classify(spark, bank_dir), "loan_id")
    assert_allclose(result.p_paid, votes.mean(axis=1))
    assert_allclose(result.radius, distances[:, -1], atol=1e-12)

    approximate = to_sorted_pandas(
        training.approx_nearest_loans(spark, bank_dir), "loan_id", "neighbour_no"
    )
    approx_distances = approximate.distance.to_numpy().reshape(len(holdout), 5)
    assert not approximate.duplicated(["loan_id", "neighbour_id"]).any()
    assert (approx_distances <= distances[:, -1:] + 1e-12).mean() >= 0.95
    assert (
        approx_distances <= distances[:, -1:] / training.APPROXIMATE_REACH + 1e-12
    ).all()


def test_approximate_search_maintains_recall_when_pruning_regions(spark, data_dir):
    train, holdout = split(
        brute_force.load_labelled_loans(f"{data_dir}/sf0.1", MODEL_FEATURES)
    )
    _, distances = neighbour_votes(holdout, train, train, 5)
    result = to_sorted_pandas(
        training.approx_nearest_loans(spark, f"{data_dir}/sf0.1"),
        "loan_id",
        "neighbour_no",
    )
    assert (
        0.97
        <= (
            result.distance.to_numpy().reshape(-1, 5) <= distances[:, -1:] + 1e-12
        ).mean()
        < 1
    )


def test_knn_accuracy_matches_reference_for_each_k(spark, bank_dir, loans):
    result = to_sorted_pandas(training.knn_accuracy_by_k(spark, bank_dir), "k")
    correct = count_correct_by_k(split(loans)[0])
    assert_array_equal(result.correct, correct)
    assert list(result.k[result.best]) == [K_GRID[np.argmax(correct)]]


def test_tuned_knn_matches_reference_on_augmented_table(
    spark, bank_dir, self_trained, enlarged
):
    result = to_sorted_pandas(
        self_training.train_knn(spark, bank_dir, export_dir=str(self_trained[1])),
        "loan_id",
    )
    train, holdout = split(enlarged)
    k = K_GRID[np.argmax(count_correct_by_k(train))]
    assert set(result.k) == {k}
    assert_allclose(
        result.p_paid, neighbour_votes(holdout, train, train, k)[0].mean(axis=1)
    )


def assert_leaf_scores_match_train_rate(result):
    paid_rate_by_leaf = split(result)[0].groupby("leaf").status.mean()
    assert_allclose(result.p_paid, paid_rate_by_leaf[result.leaf])


def test_unpruned_tree_fits_training_data(spark, bank_dir, enlarged):
    result = to_sorted_pandas(
        self_training.train_decision_tree(spark, bank_dir), "loan_id", "source"
    )
    assert_array_equal(
        result[["loan_id", "source", "status"]],
        enlarged[["loan_id", "source", "status"]],
    )
    assert_leaf_scores_match_train_rate(result)
    assert brute_force.auc(split(result)[0].status, split(result)[0].p_paid) > 0.99


def test_pruned_tree_keeps_only_subtrees_meeting_cost_complexity_threshold(
    spark, bank_dir, loans
):
    result = to_sorted_pandas(training.pruned_tree(spark, bank_dir), "loan_id")
    assert_leaf_scores_match_train_rate(result)
    train = split(result)[0]

    def count_errors(rows):
        return min(rows.status.sum(), len(rows) - rows.status.sum())

    assert train.leaf.value_counts().min() >= 7
    ancestors = {
        leaf: {int(leaf) >> shift for shift in range(1, int(leaf).bit_length())}
        for leaf in train.leaf.unique()
    }
    for node in set().union(*ancestors.values()):
        node_rows = train[
            train.leaf.isin([leaf for leaf in ancestors if node in ancestors[leaf]])
        ]
        error_reduction = count_errors(node_rows) - sum(
            count_errors(rows) for _, rows in node_rows.groupby("leaf")
        )
        assert len(node_rows) >= 20 and 100 * error_reduction >= count_errors(train) * (
            node_rows.leaf.nunique() - 1
        )

    for leaf, rule in to_sorted_pandas(
        training.pruned_tree_rules(spark, bank_dir), "leaf"
    )[["leaf", "rule"]].to_numpy():
        match_count = (
            spark.createDataFrame(loans[["loan_id", *MODEL_FEATURES]])
            .where(rule)
            .count()
        )
        # A threshold can equal a loan's balance_std exactly, and DuckDB may compute that value higher in the last digit.
        assert abs(match_count - (result.leaf == leaf).sum()) <= 2 * rule.count(
            "balance_std"
        )


def test_forest_and_network_score_every_test_loan(
    spark, bank_dir, loans, self_trained, tmp_path
):
    for job in (self_training.train_random_forest, self_training.train_neural_net):
        result = to_sorted_pandas(
            job(spark, bank_dir, str(tmp_path), str(self_trained[1])), "loan_id"
        )
        assert_array_equal(result.loan_id, split(loans)[1].loan_id)
        assert result.p_paid.between(0, 1).all()
        assert_array_equal(result.predicted, result.p_paid > 0.5)
    tuning = read_export(tmp_path / "reports/neural_net_tuning").sort_values(
        "width", ignore_index=True
    )
    assert tuple(tuning.width) == WIDTHS
    assert set(result.width) == {tuning.width[tuning.accuracy.idxmax()]}


def assert_min_holdout_auc(scored_df, min_auc):
    rows = to_sorted_pandas(scored_df, "loan_id")
    holdout = split(rows)[1] if "split" in rows else rows
    assert len(holdout) >= 1_000
    assert brute_force.auc(holdout.status, holdout.p_paid) >= min_auc


@pytest.fixture(scope="session")
def large_export(spark, data_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("large_export"))
    teacher = self_training.TeacherModel(Bank(spark, f"{data_dir}/sf0.1"))
    Outputs(spark, export_dir).export("enlarged_table", teacher.enlarged_table())
    return export_dir


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [
        (self_training.train_knn, 0.6),
        (self_training.train_decision_tree, 0.55),
        (self_training.train_random_forest, 0.75),
        (self_training.train_neural_net, 0.75),
    ],
)
def test_model_trained_on_augmented_table_meets_min_holdout_auc(
    spark, data_dir, large_export, job, least_auc
):
    assert_min_holdout_auc(
        job(spark, f"{data_dir}/sf0.1", export_dir=large_export), least_auc
    )


def test_pruned_tree_meets_min_holdout_auc(spark, data_dir):
    assert_min_holdout_auc(training.pruned_tree(spark, f"{data_dir}/sf0.1"), 0.55)


@pytest.fixture(scope="session")
def variants(bank_dir):
    """Return the loans with their retained principal components, and the three feature sets to compare."""
    loans = brute_force.load_labelled_loans(bank_dir, COMPARISON_FEATURES)
    scores, _ = brute_force.principal_components(loans, COMPARISON_FEATURES)
    num_components = (
        np.argmax(scores.var(axis=0).cumsum() >= 0.8 * scores.var(axis=0).sum()) + 1
    )
    components = {f"pc{i + 1}": scores[:, i] for i in range(num_components)}
    feature_sets = {
        "original": COMPARISON_FEATURES,
        "components": [*components],
        "both": [*COMPARISON_FEATURES, *components],
    }
    return loans.assign(**components), feature_sets


def test_models_are_compared_on_three_feature_sets(spark, bank_dir, variants):
    result = to_sorted_pandas(
        comparison.compare_models(spark, bank_dir), "model"
    ).set_index(["model", "feature_set"])
    train, holdout = split(variants[0])
    assert (
        len(result) == 9
        and set(result.test_rows) == {len(holdout)}
        and result.notna().all(axis=None)
    )
    for name, features in variants[1].items():
        expected = {
            "knn": neighbour_votes(holdout, train, train, 5, features)[0].mean(axis=1),
            "naive_bayes": brute_force.naive_bayes(
                train[features].to_numpy(float),
                train.status,
                holdout[features].to_numpy(float),
                sample=True,
            ),
        }
        for model, p_paid in expected.items():
            assert result.accuracy[model, name] == pytest.approx(
                ((p_paid > 0.5) == holdout.status).mean()
            )
            assert result.auc[model, name] == pytest.approx(
                brute_force.auc(holdout.status, p_paid), abs=0.005
            )


def assert_metrics_match(metrics, status, p_paid):
    assert_array_equal(
        metrics[["tn", "fp", "fn", "tp"]], np.bincount(2 * status + (p_paid > 0.5))
    )
    assert metrics.auc == pytest.approx(brute_force.auc(status, p_paid))


def test_logistic_regression_is_compared_on_three_feature_sets(
    spark, bank_dir, variants
):
    result = to_sorted_pandas(
        comparison.compare_logistic_feature_sets(spark, bank_dir), "feature_set"
    ).set_index("feature_set")
    train, holdout = split(variants[0])
    for name, features in variants[1].items():
        p_paid = brute_force.predict_tuned_logistic(
            train, holdout, features, result.c[name]
        )
        assert_metrics_match(result.loc[name], holdout.status, p_paid)


def test_class_balancing_improves_recall_of_unpaid_loans(spark, bank_dir):
    result = to_sorted_pandas(
        comparison.compare_class_balancing(spark, bank_dir), "balancing"
    ).set_index("balancing")
    train, holdout = split(brute_force.load_labelled_loans(bank_dir, BASELINE_FEATURES))
    x_train, x_test = (
        brute_force.standardise(rows, train, BASELINE_FEATURES)
        for rows in (train, holdout)
    )
    for name, balanced in [("none", False), ("weights", True)]:
        assert_metrics_match(
            result.loc[name],
            holdout.status,
            brute_force.logistic(x_train, train.status, x_test, 1, balanced),
        )
    assert result.recall_unpaid["undersample"] >= result.recall_unpaid["none"]
    assert result.fn["undersample"] > result.fn["none"]


def test_transaction_model_weights_loans_equally(spark, bank_dir, tmp_path):
    sql = f"""{WITH_BANK} SELECT loan_id, amount::DOUBLE AS amount_trans, balance::DOUBLE AS balance,
        (clean_type IS NOT DISTINCT FROM 'credit')::INT AS is_credit,
        (clean_type IS NOT DISTINCT FROM 'withdrawal')::INT AS is_withdrawal FROM pairs"""
    examples = to_sorted_pandas(run_sql(sql, bank_dir), "loan_id").dropna()
    examples, features = (
        examples.merge(brute_force.load_labelled_loans(bank_dir, BASELINE_FEATURES)),
        TRANSACTION_FEATURES,
    )
    train = split(examples)[0]
    x_train, x_all = (
        brute_force.standardise(rows, train, features) for rows in (train, examples)
    )
    weights = 1 / train.groupby("loan_id").status.transform("size").to_numpy()
    examples["p_paid"] = brute_force.logistic(
        x_train, train.status, x_all, weights, balanced=False
    )
    per_loan = examples.groupby("loan_id").p_paid

    result = to_sorted_pandas(
        train_on_transactions(spark, bank_dir, str(tmp_path)), "loan_id"
    ).set_index("loan_id")
    assert result.examples.to_dict() == per_loan.size().to_dict()
    assert_allclose(result.p_detail, per_loan.mean(), atol=1e-8)
    summary_scores = to_sorted_pandas(
        training.logistic_plain(spark, bank_dir), "loan_id"
    ).set_index("loan_id")
    assert_allclose(result.p_summary, summary_scores.p_paid[result.index])
    metrics = read_export(tmp_path / "reports/transaction_model_metrics").set_index(
        "model"
    )
    holdout = split(result)[1]
    for model in ("detail", "summary"):
        assert metrics.auc[model] == pytest.approx(
            brute_force.auc(holdout.status, holdout[f"p_{model}"])
        )
