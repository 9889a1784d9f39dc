"""Test the statistics, sampling and clustering jobs against single-machine reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from creditloom.operators.features import COMPARISON_FEATURES, MODEL_FEATURES
from creditloom.plans import (
    exploration,
    preparation,
    segmentation,
)
from creditloom.plans.bank_sql import WITH_BANK
from tests import brute_force
from tests.comparing import to_sorted_pandas, read_export, run_sql


@pytest.fixture(scope="session")
def loans(bank_dir):
    return load_loans_with_components(bank_dir)


def load_loans_with_components(bank_dir):
    """Load the labelled loans with no missing features and add their first two principal components."""
    rows = brute_force.load_labelled_loans(bank_dir, MODEL_FEATURES)
    scores, _ = brute_force.principal_components(rows, MODEL_FEATURES)
    return rows.assign(pc1=scores[:, 0], pc2=scores[:, 1])


def get_feature_matrix(loans, feature_set="components"):
    return loans[segmentation.FEATURE_SETS[feature_set]].to_numpy(float)


def test_density_curve_approximates_exact_kde(spark, bank_dir):
    result = to_sorted_pandas(exploration.density_curve(spark, bank_dir), "point_no")
    balances = run_sql(
        "SELECT balance::DOUBLE FROM trans_dev WHERE balance IS NOT NULL", bank_dir
    )[0].to_numpy()
    bandwidth = balances.std(ddof=1) * len(balances) ** -0.2
    grid = np.linspace(
        balances.min() - 3 * bandwidth, balances.max() + 3 * bandwidth, 200
    )
    kernels = np.array(
        [np.exp(-(((x - balances) / bandwidth) ** 2) / 2).mean() for x in grid]
    )
    exact = kernels / bandwidth / np.sqrt(2 * np.pi)
    assert_allclose(result.x, grid)
    assert_allclose(result.bandwidth, bandwidth)
    assert_allclose(result.density, exact, atol=2e-4 * exact.max())


def test_approximate_percentiles_are_within_rank_error(spark, bank_dir):
    result = to_sorted_pandas(exploration.approx_percentiles(spark, bank_dir), "pct")
    sql = f"""{WITH_BANK}
        SELECT year(trans_day) AS trans_year, amount::DOUBLE AS amount, balance::DOUBLE AS balance FROM bookings"""
    groups = (
        run_sql(sql, bank_dir)
        .to_pandas()
        .melt("trans_year")
        .dropna()
        .groupby(["trans_year", "variable"])
        .value
    )
    assert len(result) == 7 * len(groups)
    for year, column, pct, n, estimate in result.to_numpy():
        values = groups.get_group((year, column))
        assert n == len(values)
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_approximate_distinct_counts_are_within_five_percent(spark, bank_dir):
    sql = f"""{WITH_BANK}
        SELECT period, count(*), count(DISTINCT account_id), count(DISTINCT other_account), count(DISTINCT amount)
        FROM (SELECT *, unnest([(trans_day::TEXT)[:7], (trans_day::TEXT)[:4], 'all']) AS period FROM bookings)
        WHERE trans_day IS NOT NULL GROUP BY period"""
    result = to_sorted_pandas(
        exploration.approx_distinct_counts(spark, bank_dir), "period"
    )
    exact = to_sorted_pandas(run_sql(sql, bank_dir), "period")
    assert_array_equal(result.iloc[:, :2], exact.iloc[:, :2])
    assert_allclose(result.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)


def test_undersample_balances_classes(spark, bank_dir):
    result = to_sorted_pandas(preparation.undersample(spark, bank_dir), "loan_id")
    labelled = brute_force.load_labelled_loans(bank_dir, [])
    assert_array_equal(result[["loan_id", "status"]], labelled[["loan_id", "status"]])
    assert (
        set(result.groupby("status").kept.sum())
        == set(result.sample_size)
        == {labelled.status.value_counts().min()}
    )


def test_stratified_folds_preserve_class_proportions(spark, bank_dir, loans):
    result = to_sorted_pandas(preparation.stratified_folds(spark, bank_dir), "loan_id")
    assert_array_equal(result.loan_id, loans.loan_id[loans.split == "train"])
    sizes = pd.crosstab(result.status, result.fold)
    assert (
        list(sizes.columns) == [0, 1, 2, 3, 4]
        and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    )


def test_pca_scores_and_loadings_match_brute_force(spark, bank_dir, loans):
    scores = to_sorted_pandas(preparation.pca_scores(spark, bank_dir), "loan_id")
    assert_allclose(scores, loans[["loan_id", "pc1", "pc2"]], atol=1e-9)
    report = to_sorted_pandas(
        preparation.pca_loadings(spark, bank_dir), "component"
    ).pivot(index="component", columns="feature")
    _, loadings = brute_force.principal_components(loans, MODEL_FEATURES)
    assert_allclose(report.loading[MODEL_FEATURES], loadings, atol=1e-9)
    assert_allclose(
        report.correlation.loc[1, MODEL_FEATURES],
        loans[MODEL_FEATURES].corrwith(loans.pc1),
        atol=1e-9,
    )


def test_pca_retains_components_until_eighty_percent_explained_variance(
    spark, bank_dir, tmp_path
):
    loans = brute_force.load_labelled_loans(bank_dir, COMPARISON_FEATURES)
    scores, _ = brute_force.principal_components(loans, COMPARISON_FEATURES)
    variance_ratios = scores.var(axis=0) / scores.var(axis=0).sum()
    report = to_sorted_pandas(preparation.pca_variance(spark, bank_dir), "component")
    assert_allclose(report.deviation, scores.std(axis=0, ddof=1))
    assert_allclose(
        report[["share", "running_share"]].T,
        [variance_ratios, variance_ratios.cumsum()],
    )
    assert_array_equal(report.kept, variance_ratios.cumsum() - variance_ratios < 0.8)

    n_components = report.kept.sum()
    components = to_sorted_pandas(
        preparation.feature_variants(spark, bank_dir, str(tmp_path)), "loan_id"
    ).filter(like="pc")
    assert_allclose(
        components.iloc[:, :n_components], scores[:, :n_components], atol=1e-9
    )
    assert components.iloc[:, n_components:].isna().all(axis=None)
    for name, n_features in {
        "original": 7,
        "components": n_components,
        "both": 7 + n_components,
    }.items():
        assert read_export(tmp_path / f"features_{name}").shape == (
            len(loans),
            3 + n_features,
        )


def assert_four_clusters_in_order(points, labels):
    assert list(pd.Series(points[:, 0]).groupby(labels).mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]


def test_kmeans_converges_with_wcss_close_to_best_random_restart(
    spark, bank_dir, loans
):
    points = get_feature_matrix(loans)
    labels = to_sorted_pandas(
        segmentation.kmeans_segments(spark, bank_dir), "loan_id"
    ).cluster.to_numpy()
    assert_four_clusters_in_order(points, labels)
    assert (
        brute_force.nearest_centroid_labels(points, labels) == labels
    ).mean() >= 0.99
    assert brute_force.wcss(points, labels) <= 1.03 * brute_force.best_kmeans_cost(
        points, 4, 25
    )

    profile = to_sorted_pandas(segmentation.cluster_profile(spark, bank_dir), "cluster")
    clusters = loans.groupby(labels)
    assert_array_equal(profile.loans, clusters.size())
    means = clusters[["pc1", "status", "amount_loan"]].mean()
    assert_allclose(profile[["pc1_mean", "paid_share", "amount_loan"]], means)
    assert_allclose(
        profile[["pc1_variance", "pc2_variance"]], clusters[["pc1", "pc2"]].var()
    )


def test_ward_wcss_is_comparable_to_kmeans(spark, bank_dir, loans):
    points = get_feature_matrix(loans)
    labels = to_sorted_pandas(
        segmentation.ward_segments(spark, bank_dir), "loan_id"
    ).cluster.to_numpy()
    assert_four_clusters_in_order(points, labels)
    assert brute_force.wcss(points, labels) <= 1.5 * brute_force.best_kmeans_cost(
        points, 4, 25
    )

    merges = to_sorted_pandas(
        segmentation.ward_dendrogram(spark, bank_dir), "clusters"
    ).set_index("clusters")
    assert set(merges.start_groups) == {len(loans)} and set(merges.start_wcss) == {0}
    assert merges.height.is_monotonic_decreasing and merges.smaller_size[
        1
    ] + merges.larger_size[1] == len(loans)
    assert_allclose(
        merges.wcss[[1, 4]],
        [brute_force.wcss(points, 0 * labels), brute_force.wcss(points, labels)],
    )

    grid = to_sorted_pandas(
        segmentation.segment_scatter_grid(spark, bank_dir), "cluster"
    )
    bin_edges = [np.linspace(axis.min(), axis.max(), 26) for axis in points.T]
    for cluster, cells in grid.groupby("cluster"):
        counts = np.histogram2d(*points[labels == cluster].T, bin_edges)[0]
        assert_array_equal(cells.n, counts[cells.x_bin, cells.y_bin])
    assert grid.n.sum() == len(loans)


def test_elbow_curve_is_close_to_best_of_ten_random_restarts(spark, bank_dir, loans):
    for feature_set, curve in to_sorted_pandas(
        segmentation.elbow_curve(spark, bank_dir), "k"
    ).groupby("feature_set"):
        best_wcss = np.array(
            [
                brute_force.best_kmeans_cost(
                    get_feature_matrix(loans, feature_set), k, 10
                )
                for k in range(1, 11)
            ]
        )
        assert curve.wcss.iloc[0] == pytest.approx(best_wcss[0], rel=1e-9) and set(
            curve.n
        ) == {len(loans)}
        assert (curve.wcss <= 1.15 * best_wcss).all()
        assert_allclose(curve.delta, curve.wcss.diff().fillna(0))


def test_silhouette_by_status(spark, bank_dir, loans):
    result = to_sorted_pandas(
        segmentation.silhouette_by_status(spark, bank_dir), "group_name"
    )
    widths = brute_force.silhouette_widths(get_feature_matrix(loans), loans.status)
    groups = [widths, widths[loans.status == 1], widths[loans.status == 0]]
    assert list(result.group_name) == ["all", "paid", "unpaid"] and list(
        result.loans
    ) == list(map(len, groups))
    assert_allclose(result.silhouette, list(map(np.mean, groups)), atol=0.015)


def test_segmentations_are_compared_by_silhouette(spark, bank_dir, loans, tmp_path):
    result = to_sorted_pandas(
        segmentation.segment_borrowers(spark, bank_dir, str(tmp_path)), "loan_id"
    )
    costs = {}
    for (feature_set, method), rows in result.groupby(["feature_set", "method"]):
        points = get_feature_matrix(loans, feature_set)
        labels = rows.cluster.to_numpy()
        assert_four_clusters_in_order(points, labels)
        assert_allclose(
            rows.silhouette,
            brute_force.silhouette_widths(points, labels).mean(),
            atol=0.015,
        )
        costs[feature_set, method] = brute_force.wcss(points, labels)
    assert all(
        costs[name, "ward"] <= 1.5 * costs[name, "kmeans"]
        for name in segmentation.FEATURE_SETS
    )
    expected_row_counts = {
        "elbow_curve": 20,
        "cluster_profiles": 16,
        "regression_significance": 8,
        "status_correlations": 7,
    }
    assert {
        name: len(read_export(tmp_path / "reports" / name))
        for name in expected_row_counts
    } == expected_row_counts

    bin_edges = [
        np.linspace(axis.min(), axis.max(), 26) for axis in get_feature_matrix(loans).T
    ]
    maps = to_sorted_pandas(segmentation.segmentation_maps(spark, bank_dir), "cluster")
    loans_by_segment = result.merge(loans, on="loan_id").groupby(
        ["feature_set", "method", "cluster"]
    )
    for segment, cells in maps.groupby(["feature_set", "method", "cluster"]):
        counts = np.histogram2d(
            *get_feature_matrix(loans_by_segment.get_group(segment)).T, bin_edges
        )[0]
        assert_array_equal(cells.loans, counts[cells.x_bin, cells.y_bin])
    assert maps.loans.sum() == 4 * len(loans)


def test_segmentations_stay_within_error_bounds_on_larger_dataset(
    spark, data_dir, tmp_path
):
    loans = load_loans_with_components(f"{data_dir}/sf0.1")
    result = to_sorted_pandas(
        segmentation.segment_borrowers(spark, f"{data_dir}/sf0.1", str(tmp_path)),
        "loan_id",
    )
    curves = read_export(tmp_path / "reports/elbow_curve")
    assert len(loans) >= 5_000
    for feature_set, assignments in result.groupby("feature_set"):
        points = get_feature_matrix(loans, feature_set)
        kmeans_labels, ward_labels = (
            rows.cluster.to_numpy() for _, rows in assignments.groupby("method")
        )
        assert (
            brute_force.nearest_centroid_labels(points, kmeans_labels) == kmeans_labels
        ).mean() >= 0.99
        assert brute_force.wcss(
            points, kmeans_labels
        ) <= 1.03 * brute_force.best_kmeans_cost(points, 4, 25)
        assert brute_force.wcss(points, ward_labels) <= 1.5 * brute_force.wcss(
            points, kmeans_labels
        )
        for _, rows in assignments.groupby("method"):
            assert_allclose(
                rows.silhouette,
                brute_force.silhouette_widths(points, rows.cluster).mean(),
                atol=0.02,
            )
        for row in curves[curves.feature_set == feature_set].itertuples():
            assert row.wcss <= 1.15 * brute_force.best_kmeans_cost(points, row.k, 10)
