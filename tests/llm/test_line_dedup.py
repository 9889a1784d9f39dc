import numpy as np
import pytest

from creditloom.llm import line_dedup, patches
from creditloom.llm.cuckoo import CAPACITY, CuckooFilter
from creditloom.llm.line_dedup import LineIndex
from creditloom.runtime import materialize
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


def count_stored_fingerprints(index):
    return sum(
        np.count_nonzero(CuckooFilter(row.slots).slots)
        for row in index.filters.collect()
    )


@pytest.mark.parametrize("size", [CAPACITY, 70_000])
def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion(size):
    keys, absent_keys = np.random.default_rng(size).integers(-(2**63), 2**63, (2, size))
    cuckoo = CuckooFilter()
    cuckoo.insert(keys)
    assert (
        cuckoo.may_contain(keys).all()
        and cuckoo.may_contain(absent_keys).mean() < 0.001
    )

    cuckoo = CuckooFilter(bytes(cuckoo))
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.may_contain(keys[1::2]).all()
        and cuckoo.may_contain(keys[::2]).mean() < 0.001
    )
    cuckoo.delete(keys[1::2])
    assert not cuckoo.slots.any()
    with pytest.raises(KeyError):
        cuckoo.delete(keys[:1])


def test_edge_case_rows_match_brute_force(odd_docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 500)
    index = LineIndex.build(odd_docs, keys_per_shard=5)
    assert index.shards > 1
    assert bag(index.deduplicate(odd_docs)) == bag(
        brute_force.remove_shared_lines(make_edge_case_rows())
    )


def test_index_stays_consistent_after_inserts_and_deletes(spark, tmp_path):
    rows = [
        (n, f"{prose(n % 4, 20)}\n{prose(100 + n // 2, 10)}\nown {n:10}")
        for n in range(12)
    ]
    initial_df = table(spark, rows[6:])
    incremental_df = table(spark, rows[:8])
    full_index = LineIndex.build(initial_df, keys_per_shard=4).insert(
        incremental_df, keys_per_shard=4
    )
    assert bag(full_index.deduplicate(table(spark, rows))) == bag(
        brute_force.remove_shared_lines(rows)
    )

    full_index.save(f"{tmp_path}/index")
    remaining = [row for row in rows if row[0] not in (0, 1, 4)]
    reduced = LineIndex.load(spark, f"{tmp_path}/index").delete(
        table(spark, [(0, ""), (1, ""), (4, ""), (99, "")])
    )
    assert bag(reduced.deduplicate(table(spark, remaining))) == bag(
        brute_force.remove_shared_lines(remaining)
    )
    assert (
        count_stored_fingerprints(reduced)
        == reduced.counts.rows.filter("n_docs > 1").count()
        < count_stored_fingerprints(full_index)
    )

    restored = reduced.insert(incremental_df)
    assert bag(restored.counts.rows) == bag(
        full_index.counts.rows
    ) and count_stored_fingerprints(restored) == count_stored_fingerprints(full_index)


def test_incremental_update_writes_only_affected_rows(spark, monkeypatch):
    rows = [(n, prose(n % 300, 100)) for n in range(400)]
    index = LineIndex.build(table(spark, rows))
    write_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        write_counts.append(materialized_df.count())
        return materialized_df

    for module in (line_dedup, patches):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    new_row = (-1, prose(200, 100))
    updated = index.insert(table(spark, [new_row])).delete(table(spark, rows[:1]))
    assert sum(write_counts) < 200 < 3_000 < index.references.rows.count()
    remaining = [new_row, *rows[1:]]
    assert bag(updated.deduplicate(table(spark, remaining))) == bag(
        brute_force.remove_shared_lines(remaining)
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_merge_on_read_deletes_base_and_appended_rows_and_allows_reinsert(
    spark, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})

    def make_versioned_df(start, end, version):
        return spark.range(start, end).selectExpr(f"{version} AS version", "id")

    patched = (
        patches.MergeOnReadTable(make_versioned_df(0, 4, 0), "id")
        .plus(make_versioned_df(3, 6, 1))
        .minus(spark.range(2, 5))
    )
    patched = patched.plus(make_versioned_df(2, 3, 2)).minus(spark.range(1))
    assert bag(patched.rows) == bag([(0, 1), (2, 2), (1, 5)])
    assert bag(patched.under(spark.range(2, 6))) == bag([(2, 2), (1, 5)])


def test_handles_empty_table(no_docs):
    assert not bag(LineIndex.build(no_docs).deduplicate(no_docs))
