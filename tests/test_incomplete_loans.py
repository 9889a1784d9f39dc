"""Tests for missing-value handling with surrogate splits in the pruned tree."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from creditloom.models.trees import PrunedTree
from creditloom.models.trees.crowns import NodeSplit, SplitRule
from creditloom.operators.features import APPLICATION_FEATURES, MODEL_FEATURES
from creditloom.operators.sampling import train_rows
from creditloom.plans import features_sql, training
from tests import brute_force
from tests.comparing import to_sorted_pandas, read_export, run_sql
from tests.made_up_bank import AXES


def test_missing_values_use_best_available_surrogate_then_majority_branch(spark):
    root = NodeSplit(
        [
            SplitRule(0, 5.0, False, 100),
            SplitRule(1, 0.0, True, 90),
            SplitRule(2, 1.0, False, 80),
        ],
        (30, 70),
    )
    node_splits = {1: root, 3: NodeSplit([SplitRule(2, 2.0, False, 60)], (40, 20))}
    tree = PrunedTree(AXES, node_splits, {2: (30, 0), 6: (25, 25), 7: (0, 20)})
    cases = {
        (5, -9, 9): (2, 0),
        (6, 9, 0): (6, 0.5),
        (None, 1, 9): (2, 0),
        (None, 0, 9): (7, 1),
        (None, None, 1): (2, 0),
        (None, None, 3): (7, 1),
        (None, None, None): (6, 0.5),
    }
    scored = tree.score(
        spark.createDataFrame(list(cases), "x int, y int, z int")
    ).collect()
    assert {row[:3]: row[3:] for row in scored} == cases
    assert tree.surrogate_report(spark).collect()[1] == (1, 1, "y > 0.0D", 0.9, 0.7)


def test_splits_and_surrogates_are_optimal_on_non_null_rows(loans_at, draw):
    x = draw.integers(0, 10, 4_000)
    points = np.column_stack(
        [x, draw.integers(0, 4, 4_000) - x, draw.integers(0, 10, 4_000)]
    ).astype(float)
    status = ((x > 3) | (points[:, 2] > 6)) ^ (draw.random(4_000) < 0.03)
    points[draw.random(points.shape) < [0.1, 0.3, 0.2]] = np.nan
    loans_df = loans_at(points, status).replace(float("nan"), None)
    tree = PrunedTree.fit(loans_df, AXES, surrogates=5)
    assert tree.splits[1] == ("x", 3)
    assert [
        (AXES[rule.feature], rule.reversed) for rule in tree.forks[1].questions[1:]
    ] == [("y", True)]

    def impurity(rows):
        return rows.status.sum() * (1 - rows.status.mean())

    def gain(rows, feature, threshold):
        children = rows[rows[feature] <= threshold], rows[rows[feature] > threshold]
        return (
            impurity(rows.dropna(subset=feature)) - sum(map(impurity, children))
            if min(map(len, children)) >= 7
            else -1
        )

    def max_agreement(values, goes_left):
        masks = (
            ((values <= t) == side) & values.notna()
            for t in range(-9, 10)
            for side in (goes_left, ~goes_left)
        )
        return max(mask.sum() for mask in masks)

    train = to_sorted_pandas(tree.score(train_rows(loans_df)), "loan_id")
    for node, (feature, threshold) in tree.splits.items():
        rows = train[train.leaf.map(bin).str.startswith(bin(node))]
        assert gain(rows, feature, threshold) == pytest.approx(
            max(gain(rows, f, t) for f in AXES for t in range(-9, 10))
        )
        non_null = rows.dropna(subset=feature)
        agreements = [
            max_agreement(non_null[other], non_null[feature] <= threshold)
            for other in AXES
            if other != feature
        ]
        above_baseline = [
            count
            for count in agreements
            if count > (non_null[feature] <= threshold).value_counts().max()
        ]
        assert [rule.agreeing for rule in tree.forks[node].questions[1:]] == sorted(
            above_baseline, reverse=True
        )
    assert_allclose(train.p_paid, train.groupby("leaf").status.transform("mean"))


def test_every_loan_and_application_is_assigned_a_leaf(spark, bank_dir, tmp_path):
    result = to_sorted_pandas(
        training.score_incomplete_loans(spark, bank_dir, str(tmp_path)), "loan_id"
    )
    for is_application, sql, features in [
        (False, features_sql.TRAINING_TABLE, MODEL_FEATURES),
        (True, features_sql.APPLICATION_FEATURES, APPLICATION_FEATURES),
    ]:
        actual = result[(result.source == "application") == is_application]
        expected = to_sorted_pandas(run_sql(sql, bank_dir), "loan_id")
        assert_array_equal(actual.loan_id, expected.loan_id)
        assert (
            list(actual.missing) == list(expected[features].isna().sum(axis=1))
            and actual.missing.any()
        )
    paid_rate_by_leaf = result[result.source == "train"].groupby("leaf").status.mean()
    assert_allclose(result.p_paid, paid_rate_by_leaf[result.leaf], equal_nan=False)
    surrogates = read_export(tmp_path / "reports/surrogate_splits").query("place > 0")
    assert (
        surrogates.agreement > surrogates.larger_side
    ).all() and 0 < surrogates.place.max() <= 5


def test_tree_with_surrogates_meets_min_holdout_auc(spark, data_dir):
    scored = to_sorted_pandas(
        training.score_incomplete_loans(spark, f"{data_dir}/sf0.1"), "loan_id"
    )
    holdout = scored[scored.source == "test"].dropna(subset="status")
    assert (
        len(holdout) >= 1_000
        and brute_force.auc(holdout.status, holdout.p_paid) >= 0.55
    )
