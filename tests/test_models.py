"""Model tests on small synthetic datasets, with thresholds lowered to exercise the large-scale code paths."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from creditloom.models import (
    blocks,
    kmeans,
    knn,
    logistic,
    neighbours,
    network,
    silhouette,
    trees,
)
from creditloom.models.cells import summarise_on_grid
from creditloom.models.scaling import Scaler
from creditloom.models.trees import forest
from creditloom.models.ward import WardHierarchy
from creditloom.operators.sampling import held_out_rows, stratified_folds, train_rows
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_pandas
from tests.made_up_bank import AXES


def test_block_sum_aggregates_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    row_blocks = blocks.RowBlocks(spark.range(5), ["id", "1"], n=8, rows_per_task=1)
    assert_array_equal(row_blocks.sum(lambda block: block.sum(axis=0)), [10, 5])


def test_logistic_regression_matches_mllib(loans_at, draw):
    points = draw.normal(size=(400, 3))
    loans = loans_at(points, points[:, 0] + draw.normal(size=400) > -1)
    scaler = Scaler.standard(loans, AXES)
    assembled_df = VectorAssembler(inputCols=AXES, outputCol="features").transform(
        scaler.transform(loans)
    )
    mllib_model = LogisticRegression(
        labelCol="status", regParam=1 / 400, standardization=False, tol=1e-12
    ).fit(assembled_df)
    model = logistic.fit_logistic(loans, scaler)
    assert_allclose(
        [model.intercept, *model.coefficients],
        [mllib_model.intercept, *mllib_model.coefficients],
        atol=1e-5,
    )


@pytest.mark.parametrize("rows", [7, 300])
def test_logistic_cross_validation_matches_reference_on_separable_data_with_outlier(
    loans_at, draw, rows
):
    points = np.vstack([draw.normal(size=(rows - 1, 3)), [0, 1e6, 0]])
    loans = loans_at(points, points[:, 0] > np.quantile(points[:, 0], 0.2))
    model = logistic.tune_logistic(loans, AXES)
    loans_pdf = to_sorted_pandas(stratified_folds(loans), "loan_id")
    x = brute_force.minmax(loans_pdf, loans_pdf, AXES)
    y = loans_pdf.status
    for c, accuracy in model.accuracy_by_c:
        fold_masks = [loans_pdf.fold == fold for fold in loans_pdf.fold.unique()]
        p_paid = [
            brute_force.logistic(x[~mask], y[~mask], x[mask], c, balanced=True)
            for mask in fold_masks
        ]
        fold_accuracies = [
            ((p > 0.5) == y[mask]).mean() for p, mask in zip(p_paid, fold_masks)
        ]
        assert accuracy == pytest.approx(np.mean(fold_accuracies))
    expected = brute_force.predict_tuned_logistic(loans_pdf, loans_pdf, AXES, model.c)
    assert_allclose(
        to_sorted_pandas(model.score(loans), "loan_id").p_paid, expected, atol=1e-9
    )


def test_logistic_regression_converges_on_collinear_features_with_negligible_regularisation(
    loans_at, draw
):
    points = draw.normal(size=(400, 2))
    loans = loans_at(
        np.column_stack([points, points.sum(axis=1)]),
        points[:, 0] + draw.normal(size=400) > 0,
    )
    scored = to_sorted_pandas(
        logistic.fit_logistic(loans, Scaler.standard(loans, AXES), c=1e11).score(loans),
        "loan_id",
    )
    assert_allclose(
        scored.p_paid,
        brute_force.logistic(points, scored.status, points, 1e11, balanced=False),
        atol=1e-9,
    )


def test_single_row_class_yields_untuned_model_that_round_trips(
    spark, loans_at, draw, tmp_path
):
    model = logistic.tune_logistic(
        loans_at(draw.normal(size=(9, 3)), np.arange(9) > 0), AXES
    )
    model.save(spark, str(tmp_path / "model"))
    assert (
        model.c is None
        and logistic.LogisticModel.load(spark, str(tmp_path / "model")) == model
    )


@pytest.mark.parametrize("k", [1, 7])
@pytest.mark.parametrize("layout", ["lattice", "heavy_tails"])
def test_nearest_neighbours_are_exact_with_ties_duplicates_and_dense_regions(
    loans_at, draw, monkeypatch, layout, k
):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_PATCH", 8)
    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", 25)
    points = (
        draw.integers(0, 9, (3_000, 3)) / 7
        if layout == "lattice"
        else 1e6 + draw.standard_cauchy((3_000, 3))
    )
    points[::3] = points[0]
    loans = loans_at(points)
    queries, candidates = (
        to_sorted_pandas(df, "loan_id")
        for df in (held_out_rows(loans), train_rows(loans))
    )
    indices, distances = brute_force.nearest(
        queries[AXES].to_numpy(), candidates[AXES].to_numpy(), k
    )
    pairs = neighbours.nearest_neighbours(
        held_out_rows(loans), train_rows(loans), AXES, k
    )
    actual = to_sorted_pandas(pairs, "loan_id", "neighbour_no")
    assert_array_equal(actual.neighbour_loan_id, candidates.loan_id[indices.ravel()])
    assert_array_equal(actual.distance, distances.ravel())


def test_knn_uses_all_candidates_when_fewer_than_k_and_breaks_ties_as_unpaid(loans_at):
    loans = loans_at(np.arange(5.0)[:, None], np.array([1, 0, 1, 0, 1]))
    queries = loans.where("loan_id = 4")
    candidates = loans.where("loan_id < 4")
    assert knn.classify(queries, candidates, ["x"]).collect() == [(4, 1, 0.5, 0, 4.0)]
    train_df = loans.where("loan_id != 3").withColumn("validation", loans.loan_id == 4)
    trials = knn.accuracy_by_k(train_df, ["x"], ks=[2, 7, 12]).select("correct", "best")
    assert trials.collect() == [(0, False), (1, True), (1, False)]


def test_unpruned_tree_fits_ring_identically_with_distributed_and_task_local_training(
    ring, monkeypatch
):
    scored = to_sorted_pandas(
        trees.decision_tree(train_rows(ring), AXES).score(ring), "loan_id"
    )
    is_correct = (scored.p_paid > 0.5) == scored.status
    assert (
        len(scored) == 3_000
        and is_correct[scored.split == "train"].all()
        and is_correct[scored.split == "test"].mean() > 0.93
    )
    distributed_tree = trees.decision_tree(train_rows(ring), AXES, rows_per_subtree=20)
    monkeypatch.setattr(forest, "NODES_PER_BROADCAST", 40)
    assert_array_equal(
        to_sorted_pandas(distributed_tree.score(ring), "loan_id"), scored
    )


def test_rows_with_identical_features_share_one_leaf(loans_at, draw):
    points = draw.normal(size=(3_000, 3))
    points[:1_500] = 0
    loans = loans_at(points, draw.integers(0, 2, 3_000))
    scored = to_sorted_pandas(
        trees.decision_tree(train_rows(loans), AXES, rows_per_subtree=200).score(loans),
        "loan_id",
    )[:1_500]
    assert scored.leaf.nunique() == 1
    assert_allclose(
        scored.p_paid, scored.status[scored.split == "train"].mean(), atol=0.002
    )


def test_forest_fits_ring_regardless_of_row_order_and_subtree_size(ring):
    model = trees.random_forest(train_rows(ring), AXES, trees=30)
    scored = to_sorted_pandas(model.score(held_out_rows(ring)), "loan_id")
    assert (
        brute_force.auc(scored.status, scored.p_paid) > 0.98
        and scored.p_paid.nunique() > 10
    )
    repartitioned_model = trees.random_forest(
        train_rows(ring).repartition(3), AXES, trees=30, rows_per_subtree=1_500
    )
    assert repartitioned_model.pieces.count() > 2 * model.pieces.count()
    assert_same_rows(repartitioned_model.nodes(), model.nodes())


def test_reloaded_forest_gives_same_scores_independent_of_other_rows(
    spark, ring, tmp_path
):
    model = trees.random_forest(train_rows(ring), AXES, trees=10)
    model.save(spark, str(tmp_path))
    reloaded = trees.Forest.load(spark, str(tmp_path))
    assert_same_rows(
        reloaded.score(ring.where("x > 0")), model.score(ring).where("x > 0")
    )


def test_forest_uses_exact_quantile_thresholds_and_splits_until_leaves_are_pure(
    loans_at, draw
):
    points = np.column_stack([draw.integers(0, 8, (20_000, 2)), np.zeros(20_000)])
    loans = loans_at(points, points.sum(axis=1) % 2)
    leaves = trees.random_forest(loans, AXES, trees=8).nodes().where("feature IS NULL")
    assert {leaf.p_paid for leaf in leaves.collect()} == {0, 1}

    values = draw.lognormal(size=(20_000, 1))
    (thresholds,) = trees.random_forest(loans_at(values), ["x"], trees=1).thresholds
    assert_allclose(thresholds, np.quantile(values, np.arange(1, 32) / 32), rtol=1e-12)


def test_pruning_keeps_real_structure_and_removes_noise(loans_at, draw):
    points = draw.integers(0, 10, (4_000, 3)).astype(float)
    is_noise = draw.random(4_000) < 0.05
    tree = trees.PrunedTree.fit(
        loans_at(points, ((points[:, 0] > 2) | (points[:, 1] > 6)) ^ is_noise), AXES
    )
    assert tree.splits == {1: ("x", 2.0), 2: ("y", 6.0)}
    assert trees.PrunedTree.fit(loans_at(points, is_noise), AXES).splits == {}


def test_network_fits_ring_regardless_of_partitioning_and_round_trips(
    spark, ring, settings, tmp_path
):
    def score_test_set(model):
        return to_sorted_pandas(model.score(held_out_rows(ring)), "loan_id")

    model = network.tune_network(train_rows(ring), AXES, widths=[2, 40])
    scored = score_test_set(model)
    assert model.width == 40 and brute_force.auc(scored.status, scored.p_paid) > 0.97
    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned_model = network.tune_network(
        train_rows(ring).repartition(3), AXES, widths=[40]
    )
    assert (
        np.abs(score_test_set(repartitioned_model).p_paid - scored.p_paid).mean() < 0.01
    )
    model.save(spark, str(tmp_path))
    assert_array_equal(
        score_test_set(network.NetworkModel.load(spark, str(tmp_path))), scored
    )


def test_reloaded_knn_model_gives_same_scores(spark, ring, tmp_path):
    model = knn.tune_knn(train_rows(ring), AXES)
    model.save(spark, str(tmp_path))
    reloaded = knn.KnnModel.load(spark, str(tmp_path))
    assert_same_rows(
        reloaded.score(held_out_rows(ring)), model.score(held_out_rows(ring))
    )


def test_grid_summary_is_bounded_and_preserves_sum_of_squares_with_extreme_outlier(
    loans_at, draw
):
    points = np.vstack([draw.normal(size=(3_000, 2)), [1e7, 0]])
    cells = summarise_on_grid(loans_at(points), ["x", "y"], max_cells=100)
    between_cell_ss = cells.sizes @ ((cells.centres - points.mean(axis=0)) ** 2).sum(
        axis=1
    )
    assert 30 < len(cells.sizes) < 125 and cells.n == 3_001
    assert cells.scatter.sum() + between_cell_ss == pytest.approx(
        brute_force.wcss(points, np.zeros(3_001)), rel=1e-13
    )


def is_same_clustering(labels, other_labels):
    return (
        len(set(zip(labels, other_labels)))
        == len(set(labels))
        == len(set(other_labels))
    )


def test_ward_is_exact_on_few_distinct_points(loans_at, draw):
    points = draw.lognormal(size=(120, 2))[draw.integers(0, 120, 200)]
    loans = loans_at(points)
    actual = to_sorted_pandas(
        WardHierarchy.fit(loans, ["x", "y"]).transform(loans), "loan_id"
    )
    assert is_same_clustering(actual.cluster, brute_force.ward(points, 4))


@pytest.mark.parametrize(("planted", "spread"), [(4, 0.6), (3, 0)])
def test_kmeans_and_coarse_grid_ward_recover_ground_truth_clusters(
    loans_at, draw, planted, spread
):
    labels = draw.integers(0, planted, 2_000)
    loans = loans_at(
        np.array([[0, 0], [10, 9], [20, -3], [31, 8]])[labels]
        + spread * draw.normal(size=(2_000, 2))
    )
    for model in (
        kmeans.fit_kmeans(loans, ["x", "y"])[0],
        WardHierarchy.fit(loans, ["x", "y"], start_groups=64),
    ):
        assert_array_equal(
            to_sorted_pandas(model.transform(loans), "loan_id").cluster, labels + 1
        )


def test_kmeans_is_independent_of_partitioning_and_raises_if_not_converged(
    loans_at, draw, monkeypatch
):
    points = draw.lognormal(size=(4_000, 3))
    loans = loans_at(points)
    (model,) = kmeans.fit_kmeans(loans, AXES)
    labels = to_sorted_pandas(model.transform(loans), "loan_id").cluster.to_numpy()
    assert (
        brute_force.nearest_centroid_labels(points, labels) == labels
    ).mean() >= 0.995
    assert model.wcss == pytest.approx(brute_force.wcss(points, labels))
    monkeypatch.setattr(blocks, "MOST_ROWS_PER_TASK", 900)
    assert_allclose(
        kmeans.fit_kmeans(loans.repartition(3), AXES)[0].centres, model.centres
    )
    monkeypatch.setattr(kmeans, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        kmeans.fit_kmeans(loans, AXES)


def test_silhouette_refines_grid_until_within_tolerance(loans_at, draw, monkeypatch):
    monkeypatch.setattr(silhouette, "CELL_BUDGETS", (16, 128, 1_024, 8_192))
    points = draw.normal(size=(3_000, 3))
    labels = np.where(np.arange(3_000) == 0, 9, points[:, 0] > 0.5)
    actual = to_sorted_pandas(
        silhouette.silhouette(loans_at(points, labels), AXES, "status"), "status"
    )
    widths = brute_force.silhouette_widths(points, labels)
    assert_allclose(
        actual.silhouette,
        pd.Series(widths).groupby(labels).mean(),
        atol=silhouette.TOLERANCE,
    )
    assert tuple(actual.iloc[2]) == (9, 1, 0)


def test_kmeans_and_silhouette_stay_accurate_with_extreme_outlier(loans_at, draw):
    labels = np.append(draw.integers(2, 5, 300), 1)
    points = np.column_stack(
        [np.where(labels == 1, -1e13, 20.0 * labels), np.zeros(301)]
    ) + draw.normal(size=(301, 2))
    loans = loans_at(points, labels)
    (model,) = kmeans.fit_kmeans(loans, ["x", "y"])
    assert_array_equal(
        to_sorted_pandas(model.transform(loans), "loan_id").cluster, labels
    )
    actual = to_sorted_pandas(
        silhouette.silhouette(loans, ["x", "y"], "status"), "status"
    )
    assert_allclose(
        actual.silhouette,
        pd.Series(brute_force.silhouette_widths(points, labels)).groupby(labels).mean(),
    )


def test_silhouette_is_zero_when_all_points_are_identical(loans_at):
    actual = silhouette.silhouette(
        loans_at(np.full((6, 2), 0.1), np.arange(6) % 2), ["x", "y"], "status"
    )
    assert actual.collect() == [(0, 3, 0), (1, 3, 0)]
