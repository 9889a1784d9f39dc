"""Check that large forests train in few Spark jobs and score rows without being collected to the driver."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from creditloom.models import trees
from creditloom.models.trees import forest, unpruned
from creditloom.models.trees.growth import TreeConfig
from creditloom.models.trees.pieces import LEAF
from creditloom.pipelines.calibration import calibrated
from creditloom.pipelines.units import build_pipeline
from creditloom.runtime import checkpoint
from tests.comparing import assert_same_rows
from tests.made_up_bank import AXES


@pytest.fixture
def treat_as_large(ring, monkeypatch, settings):
    """Return a function that forces the large-forest code path and makes collecting tree fragments fail."""
    to_arrow = type(ring).toArrow

    def guarded_to_arrow(df):
        assert "cuts" not in df.columns
        return to_arrow(df)

    def lower_limits():
        monkeypatch.setattr(forest, "NODES_PER_BROADCAST", 500)
        monkeypatch.setattr("creditloom.models.trees.votes.ROWS_PER_LOT", 2_000)
        monkeypatch.setattr(type(ring), "toArrow", guarded_to_arrow)
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})

    return lower_limits


def test_large_forest_is_calibrated_on_executors(ring, treat_as_large):
    model = build_pipeline("forest", AXES, numTrees=6).fit(
        ring.filter("NOT validation")
    )
    expected = checkpoint(calibrated(model, ring.filter("validation")).transform(ring))
    treat_as_large()
    assert_same_rows(
        calibrated(model, ring.filter("validation")).transform(ring), expected
    )


def test_large_forest_scores_duplicates_nulls_and_empty_input_on_executors(
    ring, treat_as_large
):
    model = trees.random_forest(ring, AXES, trees=6)
    df = ring.union(ring).selectExpr("loan_id", "x", "y", "IF(z < 1, z, NULL) AS z")
    expected = model.score(df)
    treat_as_large()
    assert_same_rows(model.score(df), expected)
    assert model.score(df.filter("x > 100")).collect() == []


def test_reloaded_large_forest_scores_on_executors(
    spark, ring, treat_as_large, tmp_path
):
    model = trees.random_forest(ring, AXES, trees=6)
    model.save(spark, str(tmp_path))
    expected = model.out_of_bag(ring, [2, 5])
    treat_as_large()
    assert_same_rows(
        trees.Forest.load(spark, str(tmp_path)).out_of_bag(ring, [2, 5]), expected
    )


@pytest.mark.parametrize("features_per_split", [1, 2, 5])
def test_splits_from_non_empty_bins_match_full_histograms(draw, features_per_split):
    config = TreeConfig([np.arange(7.0)] * 5, features_per_split)
    bins = draw.integers(0, [[8], [2], [1], [3], [4]], (5, 600))
    samples = np.vstack(
        [draw.integers(1, 4, 600), draw.integers(0, 2, 600), bins]
    ).astype(np.uint8)
    pending = {1: samples}
    for node, feature, split_bin, p_paid in zip(
        *unpruned._grow_local_subtree(config, 3, 1, samples)
    ):
        subset = pending.pop(node)
        best = config.best_splits(
            config.histograms(subset[2:], subset[1], subset[0]), 3, np.array([node])
        )
        assert (
            p_paid == np.average(subset[1], weights=subset[0])
            and (feature != LEAF) == best.possible[0]
        )
        if feature != LEAF:
            assert_array_equal([[feature], [split_bin]], best[:2])
            pending |= {
                2 * node + side: subset[:, (subset[2 + feature] > split_bin) == side]
                for side in (0, 1)
            }
    assert not pending


def test_top_levels_of_all_tree_batches_share_data_passes(ring, jobs_run):
    def count_jobs(num_trees):
        return jobs_run(
            lambda: trees.random_forest(
                ring, AXES, trees=num_trees, rows_per_subtree=2_500
            )
        )

    assert count_jobs(80) - count_jobs(16) <= 4 * 3 + 4


@pytest.mark.parametrize("node", range(1, 4))
@pytest.mark.parametrize("levels", [[8, 8, 8, 8, 8], [1, 1, 1, 2, 4]])
def test_partial_histograms_skip_unneeded_features_without_changing_splits(
    draw, node, levels
):
    config = TreeConfig([np.arange(7.0)] * 5, 2, trees=12, bootstrap=True)
    bins = draw.integers(0, levels, (600, 5)).T.copy()
    status = draw.integers(0, 2, 600)
    hashes = np.arange(600)
    batch = pa.record_batch(
        {"hash": hashes, "status": status} | dict(zip("abcde", bins))
    )
    # The binary feature is constant within each partition, so neither task alone can tell that it can split a node.
    partitions = [
        list(unpruned._bin_rows(config, [batch.filter(bins[3] % 2 == parity)]))
        for parity in (0, 1)
    ]
    top_fragment = unpruned.TreeFragment(*map(np.array, ([1], [4], [1], [0.5]))).only(
        [node > 1]
    )
    in_node = (node == 1) | ((bins[4] > 1) == node % 2)
    open_nodes = np.array([node])
    for tree in range(config.trees):
        partials = [
            next(
                unpruned._build_partial_histograms(
                    config, {tree: top_fragment}, {tree: open_nodes}, p
                )
            )
            for p in partitions
        ]
        if min(levels) > 2:
            assert (
                np.frombuffer(partials[0]["counts"][0].as_py())
                .reshape(-1, 5)
                .any(axis=0)
                .sum()
                == 2
            )
        actual = unpruned.TreeFragment.from_row(
            unpruned._split_node(config, pa.Table.from_batches(partials)), 0
        )
        weights = config.weights(tree, hashes) * in_node
        assert_array_equal(
            actual[1:3],
            config.best_splits(
                config.histograms(bins, status, weights), tree, open_nodes
            )[:2],
        )
        assert actual.p_paid == np.average(status, weights=weights)


def test_forest_saves_as_binary_and_loads_legacy_array_schema(spark, ring, tmp_path):
    model = trees.random_forest(ring, AXES, trees=3)
    path = str(tmp_path)
    model.save(spark, path)
    assert {dtype for _, dtype in spark.read.parquet(f"{path}/pieces").dtypes} == {
        "bigint",
        "binary",
    }
    table = model.pieces.toArrow()
    fragments = (
        (tree, unpruned.TreeFragment.from_row(table, i))
        for i, tree in enumerate(table["tree"].to_pylist())
    )
    rows = [
        (tree, int(fragment.nodes[0]), *(field.tolist() for field in fragment))
        for tree, fragment in fragments
    ]
    schema = "tree long, root long, nodes array<long>, features array<int>, cuts array<int>, p_paid array<double>"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(
        f"{path}/pieces"
    )
    assert_same_rows(trees.Forest.load(spark, path).score(ring), model.score(ring))
