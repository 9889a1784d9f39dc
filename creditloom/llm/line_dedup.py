"""Incremental, reversible line deduplication: sharded cuckoo filters backed by exact reference counts.

The reference table records which documents contain each line. The count table records how many do and
which one owns the line. The filters hold only shared lines, so most lines skip the exact lookup. Filter
hits are verified against the counts, so a false positive never drops a line. A line is inserted into its
filter when its count reaches two, and deleted when the count drops below two.

An update scans both exact tables, since a batch's hashed keys are spread across them, but writes only
deltas. Saving the index compacts the deltas into the base tables.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    size,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)

from creditloom.llm.arrays import to_list_array
from creditloom.llm.cuckoo import CAPACITY, CuckooFilter
from creditloom.llm.documents import (
    map_text_chunks,
    precedence,
    row_key,
    text_or_empty,
    join_annotations,
)
from creditloom.llm.patches import MergeOnReadTable
from creditloom.operators.joins import join_lookup
from creditloom.runtime import checkpoint, materialize, create_local_df

MIN_KEY_LENGTH = 10
# A line's key is stored as the two halves of its 128-bit BLAKE2 digest.
KEY = ["key_high", "key_low"]
PROBES_PER_TASK = 50_000

_FILTER_SCHEMA = "shard bigint, shards bigint, slots binary"
_SHARED = "n_docs >= 2"
_TABLES = ("references", "counts", "filters")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index and leave this one usable.

    A line's key is the line stripped of ASCII whitespace, with A-Z lower-cased. Keys shorter than ``MIN_KEY_LENGTH``
    code points are not indexed. Rows with the same id count as one document, as do all rows with a null id.
    """

    references: MergeOnReadTable
    counts: MergeOnReadTable
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, docs: DataFrame, keys_per_shard: int = CAPACITY) -> LineIndex:
        """Build an index from ``docs``, which may be empty."""
        references = materialize(_line_references(docs))
        return cls._with_new_filters(
            *_init_delta_tables(
                references, materialize(_count_docs_per_line(references))
            ),
            keys_per_shard,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load an index that :meth:`save` wrote to ``folder``."""
        references, counts, filters = (
            spark.read.parquet(f"{folder}/{table}") for table in _TABLES
        )
        return cls(
            *_init_delta_tables(references, counts),
            filters,
            filters.agg(F.max("shards")).first()[0] or 1,
        )

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, which must not already contain one."""
        for table, df in zip(
            _TABLES, (self.references.rows, self.counts.rows, self.filters)
        ):
            df.write.parquet(f"{folder}/{table}")

    def insert(self, docs: DataFrame, keys_per_shard: int = CAPACITY) -> LineIndex:
        """Add documents without rereading those already indexed. Inserts are idempotent."""
        new_refs = materialize(
            _line_references(docs).join(
                self.references.under(_distinct_ids(docs)), [*KEY, "id"], "left_anti"
            )
        )
        return self._updated(self.references.plus(new_refs), new_refs, keys_per_shard)

    def delete(self, docs: DataFrame, keys_per_shard: int = CAPACITY) -> LineIndex:
        """Delete documents by id, reassigning each line they own to the next smallest id. Unknown ids are ignored."""
        ids = _distinct_ids(docs)
        return self._updated(
            self.references.minus(ids), self.references.under(ids), keys_per_shard
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, the zero-based ``dropped`` line numbers, and the remaining ``text`` per row.

        Lines whose key occurs in two or more indexed documents are dropped from all but the one with the smallest
        id. A null or empty text counts as one empty line; a text with every line dropped becomes empty.
        """
        annotated = join_annotations(
            docs.select("doc_id", row_key(), text_or_empty().alias("text")),
            self._dropped_lines(docs),
        )
        return _remove_dropped_lines(annotated).select(
            "doc_id", "n_lines", "dropped", "text"
        )

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Return all rows and columns of ``docs``, with ``text`` replaced by the output of :meth:`deduplicate`."""
        row_without_text = struct("*").withField("text", lit("")).alias("row")
        annotated = join_annotations(
            docs.select(row_without_text, row_key(), text_or_empty().alias("text")),
            self._dropped_lines(docs),
        )
        return (
            _remove_dropped_lines(annotated)
            .select(col("row").withField("text", col("text")).alias("row"))
            .select("row.*")
        )

    @classmethod
    def _with_new_filters(
        cls, references: MergeOnReadTable, counts: MergeOnReadTable, keys_per_shard: int
    ) -> LineIndex:
        shared_keys = counts.rows.filter(_SHARED)
        shards = 2 ** math.ceil(math.log2(max(shared_keys.count() / keys_per_shard, 1)))
        empty_filters = create_local_df(shared_keys.sparkSession, [], _FILTER_SCHEMA)
        return cls(
            references,
            counts,
            _update_filters(
                empty_filters, shared_keys.withColumn("change", lit(1)), shards
            ),
            shards,
        )

    def _updated(
        self, references: MergeOnReadTable, changed_refs: DataFrame, keys_per_shard: int
    ) -> LineIndex:
        """Recount the keys in ``changed_refs`` and update the filters for those that become or stop being shared."""
        affected_keys = materialize(changed_refs.select(self.counts.key).distinct())
        old_counts = self.counts.under(affected_keys)
        new_counts = materialize(_count_docs_per_line(references.under(affected_keys)))
        counts = self.counts.minus(affected_keys).plus(new_counts)
        if counts.rows.filter(_SHARED).count() > self.shards * keys_per_shard:
            return self._with_new_filters(references, counts, keys_per_shard)
        signed_counts = new_counts.withColumn("change", lit(1)).unionByName(
            old_counts.withColumn("change", lit(-1))
        )
        changes = (
            signed_counts.filter(_SHARED)
            .groupBy(KEY)
            .agg(F.sum("change").alias("change"))
        )
        return LineIndex(
            references,
            counts,
            _update_filters(self.filters, changes, self.shards),
            self.shards,
        )

    def _dropped_lines(self, docs: DataFrame) -> DataFrame:
        """Return the line numbers to drop for each ``row_key``.

        Probes are salted and each shard's filter is replicated once per ``PROBES_PER_TASK`` lines,
        so very common lines do not cause skew.
        """
        lines = materialize(_explode_lines(docs)).withColumn(
            "shard", pmod("key_high", self.shards)
        )
        replica_counts = checkpoint(
            lines.groupBy("shard").agg(
                ceil(count("*") / PROBES_PER_TASK).alias("copies")
            )
        )
        salt = pmod(xxhash64("row_key", "line", spark_partition_id()), "copies")
        probes = join_lookup(
            lines, replica_counts, "shard", lookup_rows=self.shards
        ).withColumn("copy", salt)
        filters = self.filters.join(replica_counts, "shard").withColumn(
            "copy", expr("explode(sequence(0, copies - 1))")
        )
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            checkpoint(filters).groupBy("shard", "copy")
        )
        candidates = cogrouped.applyInArrow(_probe_filter, probes.schema)
        dropped = candidates.join(self.counts.rows.filter(_SHARED), KEY).filter(
            "row_key.id != owner"
        )
        return dropped.groupBy("row_key").agg(
            array_sort(collect_set("line")).alias("dropped")
        )


def _init_delta_tables(
    references: DataFrame, counts: DataFrame
) -> tuple[MergeOnReadTable, MergeOnReadTable]:
    """Key references by document id and counts by ``key_high``; keys sharing a ``key_high`` are recounted together."""
    return MergeOnReadTable(references, "id"), MergeOnReadTable(counts, "key_high")


def _distinct_ids(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(precedence().alias("id")).distinct())


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the ``row_key``, ``line`` number and key of each line that meets ``MIN_KEY_LENGTH``."""
    line_keys = map_text_chunks(
        _compute_line_keys,
        "lines array<struct<line: int, key_high: bigint, key_low: bigint>>",
    )["lines"]
    return docs.select(row_key(), inline(line_keys))


def _compute_line_keys(texts: pa.Array) -> dict[str, pa.Array]:
    line_numbers, digests, offsets = [], [], [0]
    for text in texts.cast(pa.binary()).to_pylist():
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * MIN_KEY_LENGTH
                or len(key.decode(errors="replace")) >= MIN_KEY_LENGTH
            ):
                line_numbers.append(line_number)
                digests.append(hashlib.blake2b(key, digest_size=16).digest())
        offsets.append(len(line_numbers))
    digest_halves = np.frombuffer(b"".join(digests), "<i8")
    lines = pa.StructArray.from_arrays(
        [np.array(line_numbers, np.int32), digest_halves[::2], digest_halves[1::2]],
        ["line", *KEY],
    )
    return {"lines": to_list_array(lines, np.array(offsets))}


def _line_references(docs: DataFrame) -> DataFrame:
    return _explode_lines(docs).select(*KEY, "row_key.id").distinct()


def _count_docs_per_line(references: DataFrame) -> DataFrame:
    return references.groupBy(KEY).agg(
        count("*").alias("n_docs"), F.min("id").alias("owner")
    )


def _update_filters(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Return the filters after inserting keys with a ``change`` of 1 and deleting keys with a ``change`` of -1."""

    def update_shard(group_key: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
        cuckoo = CuckooFilter(*stored["slots"].to_pylist())
        change = keys["change"].to_numpy()
        cuckoo.delete(keys["key_low"].to_numpy()[change < 0])
        cuckoo.insert(keys["key_low"].to_numpy()[change > 0])
        return pa.table(
            {
                "shard": [group_key[0].as_py()],
                "shards": [shards],
                "slots": [bytes(cuckoo)],
            }
        )

    changes_by_shard = changes.select(
        pmod("key_high", shards).alias("shard"), "key_low", "change"
    ).groupBy("shard")
    return checkpoint(
        changes_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            update_shard, _FILTER_SCHEMA
        )
    )


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    return probes.filter(
        CuckooFilter(*stored["slots"].to_pylist()).may_contain(
            probes["key_low"].to_numpy()
        )
    )


def _remove_dropped_lines(rows: DataFrame) -> DataFrame:
    """Add ``n_lines`` and remove the ``dropped`` lines from ``text``. A null ``dropped`` removes nothing."""
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
    )
    return rows.withColumn("lines", split("text", "\n")).withColumns(
        {
            "n_lines": size("lines").cast("bigint"),
            "text": coalesce(array_join(remaining_lines, "\n"), "text"),
            "dropped": coalesce("dropped", array()),
        }
    )
