import random

import pytest

from creditloom.llm.components import EDGE_SCHEMA, find_connected_components
from creditloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from creditloom.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


def expected_groups(rows):
    fingerprints = [brute_force.simhash(row[1]) for row in rows]
    roots = brute_force.connected_components(
        set(fingerprints), brute_force.within_hamming_distance(4)
    )
    for row, fingerprint in zip(rows, fingerprints):
        members = [
            other[0]
            for other, other_fingerprint in zip(rows, fingerprints)
            if roots[other_fingerprint] == roots[fingerprint]
        ]
        yield row[0], fingerprint, min(members, key=brute_force.rank)


def test_edge_cases_match_brute_force(odd_docs):
    assert bag(near_duplicate_groups(odd_docs)) == bag(
        expected_groups(make_edge_case_rows())
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = prose(1, 2_000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, prose(2)),
        (8, None),
        (9, " "),
    ]
    assert bag(drop_near_duplicates(table(spark, rows)).drop("source")) == bag(
        [rows[1], rows[4], rows[5]]
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(4, 2_048), (4, 24), (3, 2_048), (1, 2_048)]
)
def test_signature_bucketing_preserves_connected_components(
    spark, settings, distance, bucket_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, fingerprints = random.Random(distance), set()
    for cluster in range(40):
        members = [rng.getrandbits(64)]
        for _ in range(6 if cluster else 120):
            flipped_bits = rng.sample(range(64), rng.randint(1, 6))
            members.append(rng.choice(members) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints |= {member - 2**63 for member in members}
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        bucket_size,
    )
    roots = brute_force.connected_components(
        fingerprints, brute_force.within_hamming_distance(distance)
    )
    assert dict(find_connected_components(edges).collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_components_are_merged_across_blocks(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 160)), (7, 7)]
    roots = find_connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), links_per_block=30
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )
    assert bag(roots) == bag(expected.items())


def test_empty_table(no_docs):
    assert not bag(near_duplicate_groups(no_docs))
