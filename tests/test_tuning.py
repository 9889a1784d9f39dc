"""Tests for pipeline cross-validation and out-of-bag evaluation of forest size."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import MinMaxScaler, VectorAssembler

from creditloom.models import trees
from creditloom.models.trees import forest, unpruned
from creditloom.models.trees.growth import bootstrap_weights
from creditloom.operators.features import MODEL_FEATURES
from creditloom.operators.sampling import SEED, stratified_folds
from creditloom.pipelines.tuning import SearchSpace, cross_validate, with_p_paid
from creditloom.pipelines.units import describe_model, load_model
from creditloom.plans import preparation, tuning
from creditloom.runtime import checkpoint
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_pandas, read_export
from tests.made_up_bank import AXES


def predict_leaf_nodes(nodes, rows, depth=30):
    """Return the node each row reaches after at most ``depth`` splits. ``nodes`` holds one tree, indexed by node ID."""
    node_ids = np.ones(len(rows), int)
    for node in nodes[nodes.feature.notna() & (nodes.index < 2**depth)].itertuples():
        node_ids = np.where(
            node_ids == node.Index,
            2 * node.Index + (rows[node.feature] > node.threshold),
            node_ids,
        )
    return node_ids


def test_cross_validation_scores_are_out_of_fold(spark, bank_dir, tmp_path):
    result = to_sorted_pandas(
        tuning.cross_validate_models(spark, bank_dir, str(tmp_path)),
        "model",
        "setting",
        "loan_id",
    )
    loans = brute_force.load_labelled_loans(bank_dir, MODEL_FEATURES)
    train = loans.merge(
        to_sorted_pandas(preparation.stratified_folds(spark, bank_dir), "loan_id")
    )
    assert (
        result.groupby("model").setting.unique().map(tuple).to_dict()
        == tuning.CANDIDATES
    )

    report = read_export(tmp_path / "reports/cross_validation").set_index(
        ["model", "setting", "fold"]
    )
    for (model, setting, fold), rows in result.groupby(["model", "setting", "fold"]):
        validation = train[train.fold == fold]
        accuracy = ((rows.p_paid > 0.5) == rows.status).mean()
        assert_array_equal(
            rows[["loan_id", "status"]], validation[["loan_id", "status"]]
        )
        assert_allclose(
            [*rows.fold_accuracy, report.accuracy[model, setting, fold]], accuracy
        )
        assert report.auc[model, setting, fold] == pytest.approx(
            brute_force.auc(rows.status, rows.p_paid)
        )
        if model == "logistic":
            expected = brute_force.predict_tuned_logistic(
                train[train.fold != fold], validation, MODEL_FEATURES, setting
            )
            assert_allclose(rows.p_paid, expected, atol=1e-8)

    for model, rows in result.groupby("model"):
        best_setting = (
            report.accuracy[model].groupby("setting").mean().round(12).idxmax()
        )
        assert_array_equal(rows.best, rows.setting == best_setting)
        assert (
            describe_model(load_model(str(tmp_path), f"tuned_{model}")).setting
            == best_setting
        )
    test_report = read_export(tmp_path / "reports/tuned_models").set_index("model")
    held_out = loans[loans.split == "test"]
    refit_scores = brute_force.predict_tuned_logistic(
        train, held_out, MODEL_FEATURES, test_report.setting["logistic"]
    )
    assert test_report.auc["logistic"] == pytest.approx(
        brute_force.auc(held_out.status, refit_scores)
    )


def test_tree_candidates_beat_chance_without_leakage(spark, data_dir):
    result_df = tuning.cross_validate_models(
        spark, f"{data_dir}/sf0.1", candidates={"tree": tuning.CANDIDATES["tree"]}
    )
    aucs = [
        brute_force.auc(rows.status, rows.p_paid)
        for _, rows in to_sorted_pandas(result_df, "loan_id").groupby("setting")
    ]
    assert len(aucs) == 5 and 0.55 < min(aucs) and max(aucs) < 0.9


@pytest.mark.parametrize("family", ["lasso", "stock tree"])
def test_mllib_pipeline_tuning_refits_scaler_per_fold(loans_at, draw, family):
    points = np.vstack([draw.normal(size=(599, 3)), [0, 0, 500]])
    df = checkpoint(
        stratified_folds(loans_at(points, points[:, 0] + points[:, 1] > 0), folds=2)
    )
    if family == "lasso":
        search_space = SearchSpace.of(family, AXES, [5.0, 0.01])
        best_setting = 0.01
    else:
        tree = DecisionTreeClassifier(labelCol="status")
        stages = [
            VectorAssembler(inputCols=AXES, outputCol="raw"),
            MinMaxScaler(inputCol="raw", outputCol="features"),
        ]
        search_space = SearchSpace(
            Pipeline(stages=[*stages, tree]), tree.maxDepth, [1, 5]
        )
        best_setting = 5
    cv_result = cross_validate(df, search_space, folds=2)
    expected_df = search_space.pipeline.fit(
        df.where("fold = 0"), {search_space.param: best_setting}
    ).transform(df.where("fold = 1"))
    actual = to_sorted_pandas(
        cv_result.out_of_fold.where(f"fold = 1 AND setting = {best_setting}D"),
        "loan_id",
    )
    assert (
        cv_result.best
        == best_setting
        == cv_result.model.stages[-1].getOrDefault(search_space.param.name)
    )
    assert_allclose(
        actual.p_paid,
        to_sorted_pandas(
            with_p_paid(expected_df).select("loan_id", "p_paid"), "loan_id"
        ).p_paid,
        atol=1e-6,
    )


def test_ties_are_broken_by_smallest_setting(loans_at, draw):
    points = draw.integers(0, 2, (80, 3)).astype(float)
    df = checkpoint(stratified_folds(loans_at(points, points[:, 0]), folds=2))
    assert (
        cross_validate(df, SearchSpace.of("tree", AXES, [9, 0, 2, 1]), folds=2).best
        == 1
    )


def test_truncated_tree_predicts_class_proportions_at_that_depth(ring):
    tree = trees.decision_tree(ring, AXES)
    rows = to_sorted_pandas(ring, "loan_id")
    for depth in (1, 6):
        leaf_ids = predict_leaf_nodes(
            to_sorted_pandas(tree.nodes(), "node").set_index("node"), rows, depth
        )
        scored = to_sorted_pandas(tree.cut_to(depth).score(ring), "loan_id")
        assert_array_equal(scored.leaf, leaf_ids)
        assert_allclose(scored.p_paid, rows.status.groupby(leaf_ids).transform("mean"))


def test_single_tree_training_is_distributed_across_tasks(ring):
    tree = trees.decision_tree(ring, AXES)
    leaf_ids = to_sorted_pandas(tree.score(ring), "loan_id").leaf
    subtree_roots = [row.root for row in tree.pieces.where("root > 1").collect()]
    assert (
        max(leaf_ids.map(bin).str.startswith(bin(root)).sum() for root in subtree_roots)
        <= 3_000 / 2
    )


def test_forest_is_independent_of_training_batch_sizes(ring, monkeypatch):
    baseline = trees.random_forest(ring, AXES, trees=20)
    monkeypatch.setattr(unpruned, "TEAMS_PER_WAVE", 1)
    monkeypatch.setattr(unpruned, "NODES_AT_ONCE", 3)
    assert_same_rows(
        trees.random_forest(ring, AXES, trees=7, rows_per_subtree=1_200).nodes(),
        baseline.first(7).nodes(),
    )


@pytest.mark.parametrize("nodes_per_broadcast", [10**6, 900])
def test_out_of_bag_scores_use_exactly_the_trees_not_trained_on_each_row(
    ring, monkeypatch, nodes_per_broadcast
):
    monkeypatch.setattr(forest, "NODES_PER_BROADCAST", nodes_per_broadcast)
    model = trees.random_forest(ring, AXES, trees=12)
    rows = to_sorted_pandas(
        ring.selectExpr("*", f"xxhash64({SEED}, loan_id) AS hash"), "loan_id"
    )
    votes = []
    for tree_id, nodes in (
        to_sorted_pandas(model.nodes(), "node").set_index("node").groupby("tree")
    ):
        weights = bootstrap_weights(SEED, tree_id, rows.hash.to_numpy())
        leaf_ids = predict_leaf_nodes(nodes, rows)
        bootstrap_sample = rows.assign(leaf=leaf_ids).loc[rows.index.repeat(weights)]
        votes.append(
            np.where(
                weights == 0,
                bootstrap_sample.groupby("leaf").status.mean()[leaf_ids],
                np.nan,
            )
        )

    for n_trees, actual in to_sorted_pandas(
        model.out_of_bag(ring, [12, 1, 5]), "loan_id"
    ).groupby("trees"):
        expected = np.ma.masked_invalid(votes[:n_trees])
        assert_array_equal(actual.voters, expected.count(axis=0))
        assert_allclose(actual.p_paid, expected.mean(axis=0).filled(np.nan), atol=1e-12)
    with pytest.raises(ValueError, match="sizes from 1 to 12"):
        model.out_of_bag(ring, [13])


def test_out_of_bag_auc_improves_with_forest_size(spark, data_dir, tmp_path):
    result = to_sorted_pandas(
        tuning.forest_size_curve(spark, f"{data_dir}/sf0.1", str(tmp_path)),
        "trees",
        "loan_id",
    )
    loans = brute_force.load_labelled_loans(f"{data_dir}/sf0.1", MODEL_FEATURES).query(
        "split == 'train'"
    )
    assert (result.groupby("loan_id").voters.diff().dropna() >= 0).all()
    for n_trees, rows in result.groupby("trees"):
        scored = rows.dropna()
        assert_array_equal(rows[["loan_id", "status"]], loans[["loan_id", "status"]])
        assert (
            0.35 < rows.voters.mean() / n_trees < 0.39
            and (rows.p_paid.isna() == (rows.voters == 0)).all()
        )
        assert_allclose(rows.oob_auc, brute_force.auc(scored.status, scored.p_paid))
        assert_allclose(
            rows.oob_accuracy, ((scored.p_paid > 0.5) == scored.status).mean()
        )
    auc_by_size = result.groupby("trees").oob_auc.first()
    assert (
        tuple(auc_by_size.index) == tuning.FOREST_SIZES
        and auc_by_size.loc[100:].between(max(0.75, auc_by_size[10]), 0.92).all()
    )
    assert list(read_export(tmp_path / "reports/best_forest_size").trees) == [
        auc_by_size.idxmax()
    ]
