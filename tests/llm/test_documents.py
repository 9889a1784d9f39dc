import re

import pytest

from creditloom.llm.documents import deduplicate_rows
from creditloom.runtime import materialize
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplicates_by_id_and_text(odd_docs, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    deduplicated_df = deduplicate_rows(odd_docs).select("row.*")
    assert deduplicated_df.columns == odd_docs.columns
    assert bag(deduplicated_df.select("doc_id", "text", "source")) == bag(
        set(make_edge_case_rows())
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in ("a", "b", None, "c")]
    (retained_row,) = deduplicate_rows(table(spark, rows)).collect()
    assert deduplicate_rows(table(spark, rows[::-1], 1)).collect() == [retained_row]


def test_texts_with_unique_ids_are_not_shuffled(spark, capsys):
    deduplicate_rows(
        materialize(table(spark, [(doc_id, prose(doc_id)) for doc_id in range(9)]))
    ).explain()
    assert not re.search("Exchange", capsys.readouterr().out)
