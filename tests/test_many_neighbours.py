"""Check that k-NN search with large k is exact and sorts little more than k candidates per query."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from creditloom.models import neighbours
from creditloom.operators.sampling import held_out_rows, train_rows
from tests import brute_force
from tests.made_up_bank import AXES


@pytest.mark.parametrize("decimals", [1, 9])
def test_unbounded_radius_does_not_increase_sort_size(draw, monkeypatch, decimals):
    k, lexsort, sort_sizes = 50, np.lexsort, []
    query_points, points = np.split(draw.normal(size=(2_040, 3)).round(decimals), [40])
    indices, distances = brute_force.nearest(query_points, points, k)
    queries = pa.table(
        [np.arange(40), np.ones(40), np.full(40, np.inf), *query_points.T],
        ["loan_id", "status", "radius", *AXES],
    )
    candidates = pa.table(
        [np.arange(2_000), np.ones(2_000), *points.T],
        ["place", "neighbour_status", *AXES],
    )
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_sizes.append(len(keys[0])) or lexsort(keys)
    )
    result = neighbours._RegionSearch(AXES, ["place"], k, 256, 1.0).nearest(
        queries, candidates
    )
    assert_array_equal(result["place"], indices.ravel())
    assert_array_equal(result["distance"], distances.ravel())
    assert sum(sort_sizes) < 1.5 * k * len(query_points)


def test_pairs_are_ranked_only_after_shuffle(ring, capsys):
    neighbours.nearest_neighbours(
        held_out_rows(ring), train_rows(ring), AXES, 50
    ).explain()
    assert "WindowGroupLimit" not in capsys.readouterr().out.split("Exchange", 1)[1]
