"""Tests for approximate nearest-neighbour search over large candidate sets.

The search probes a few learned cells, which shuffles far fewer vectors than random LSH tables.
"""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from creditloom.models import cell_search
from creditloom.models.hashed_neighbours import find_lsh_neighbours
from creditloom.runtime import checkpoint
from tests import brute_force
from tests.comparing import to_sorted_pandas


@pytest.mark.parametrize("one_table", [True, False])
def test_few_probes_reach_high_recall_despite_duplicates_and_outliers(
    spark, draw, monkeypatch, one_table
):
    def create_vector_df(vectors):
        return checkpoint(
            spark.createDataFrame(
                enumerate(vectors.tolist()), "key bigint, v array<double>"
            )
        )

    monkeypatch.setattr(cell_search, "VISITORS_PER_TASK", 400)
    vectors = draw.normal(size=(5_000, 3)) @ draw.normal(size=(3, 12))
    vectors[::10], vectors[1], vectors[-1] = vectors[0], 1e4, -1e4
    candidates = vectors[:4_000]
    queries = vectors[:4_000] if one_table else vectors[4_000:]
    candidates_df = None if one_table else create_vector_df(candidates)
    result = find_lsh_neighbours(
        create_vector_df(queries), "key", "v", rows_per_block=12, among=candidates_df
    )
    pairs = to_sorted_pandas(result.pairs, "key", "neighbour_no")
    assert max(result.recall_by_tables) <= 8
    assert_array_equal(pairs.key, np.arange(len(queries)).repeat(5))
    assert_array_equal(pairs, pairs.sort_values(["key", "distance", "neighbour_id"]))
    assert not pairs.duplicated(["key", "neighbour_id"]).any()
    assert not (one_table and (pairs.key == pairs.neighbour_id).any())
    assert_allclose(
        pairs.distance,
        np.linalg.norm(queries[pairs.key] - candidates[pairs.neighbour_id], axis=1),
    )
    radii = brute_force.nearest(queries[:500], candidates, 5 + one_table)[1][:, -1]
    assert (pairs.distance[:2_500] <= radii.repeat(5) + 1e-9).mean() >= 0.93
