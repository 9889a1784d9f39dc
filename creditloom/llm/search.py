"""Exact BM25 top-k search using an index of bit-sliced Bloom signatures.

Weighted sums of slices give an upper bound on every document's score for every query. The documents with the highest
bounds are scored first, which sets a score threshold for each query. All documents whose bound meets
the threshold are then scored exactly from their texts. Bounds never underestimate, so pruning loses no results.

Scores are integers. With N non-empty documents, L terms in the corpus and n in the document, a term
with document frequency df has weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and contributes
``w * (10**9 tf DIV (1000 tf + k1 m))`` at term frequency tf, where ``m = 100 - b + b n N DIV L``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    spark_partition_id,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    concat_ranges,
    offsets_to_segment_ids,
)
from creditloom.llm.documents import iter_chunk_ranges, precedence, text_or_empty
from creditloom.llm.signatures import (
    TermCounts,
    find_candidate_texts,
    build_signature_blocks,
    hash_terms,
)
from creditloom.operators.columns import union_all
from creditloom.operators.joins import join_lookup
from creditloom.runtime import checkpoint, materialize, parallelism, create_local_df
from creditloom.sources.folders import list_committed_dirs

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CHUNK_BYTES = 2**22
TERMS_PER_BLOCK = 500_000
# Documents scored in the first pass per requested result. Larger values raise the threshold and prune more candidates.
CANDIDATES_PER_RESULT = 3
# One matrix product sums the slices of about this many query terms, from at most 1/32 as many queries.
TERMS_PER_PRODUCT = 2_048

# Each chunk of texts is stored as one vocabulary row plus one row per signature block.
_INDEX_SCHEMA = "ids array<bigint>, lengths array<bigint>, slices binary, terms array<string>, holders array<int>"
_TEXT_SCHEMA = "doc_id bigint, id bigint, text string"
_SCORE_SCHEMA = "query bigint, id bigint, score bigint"


@dataclass(frozen=True)
class Bm25Scorer:
    """BM25 parameters (``k1`` in tenths, ``b`` in percent) and the corpus's document and term counts."""

    k1: int
    b: int
    n_docs: int
    n_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization ``k1 m`` for each document length. Uses Python integers to avoid overflow."""
        relative_lengths = [
            self.b * length * self.n_docs // self.n_terms for length in lengths.tolist()
        ]
        return self.k1 * (100 - self.b + np.array(relative_lengths, np.int64))

    @staticmethod
    def saturation(
        frequencies: np.ndarray | int, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of a term with weight 1, which is non-decreasing in term frequency."""
        return 10**9 * frequencies // np.maximum(1000 * frequencies + length_norms, 1)


@dataclass(frozen=True)
class SearchIndex:
    """The ``texts`` of a corpus and its materialized index ``entries``, reusable across searches."""

    texts: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> SearchIndex:
        """Index the full text of every document in a single pass, without a shuffle."""
        texts = docs.select(
            col("doc_id").cast("bigint"),
            precedence().alias("id"),
            text_or_empty().alias("text"),
        )
        build_entries = partial(
            _build_index_entries, to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
        )
        return cls(
            texts,
            materialize(texts.drop("doc_id").mapInArrow(build_entries, _INDEX_SCHEMA)),
        )

    def save(self, path: str) -> None:
        """Write the index and its texts to a directory that does not already contain an index."""
        self.texts.write.parquet(f"{path}/texts")
        self.entries.write.parquet(f"{path}/entries")

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> SearchIndex:
        """Load several saved indexes as one. Rankings are the same as if their documents had been indexed together.

        An index stores no term weights, so a batch of documents is added or removed by including or omitting its path.
        """
        if incomplete_paths := [
            path for path in paths if not list_committed_dirs(spark, f"{path}/entries")
        ]:
            raise FileNotFoundError(
                f"No complete index lies in {', '.join(incomplete_paths)}."
            )

        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(
                *{f"{path}/{name}" for path in paths}
            )

        return cls(
            read_table("texts", _TEXT_SCHEMA), read_table("entries", _INDEX_SCHEMA)
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: int = 8,
        b: int = 90,
        terms_per_block: int = TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` documents with a positive score: ``item_id``, ``rank``, ``doc_id``, ``score``.

        ``queries`` has ``item_id`` and ``text``; each distinct term of a query counts once. Queries are processed
        in blocks of about ``terms_per_block`` terms. Ties are broken by ascending ``doc_id``, nulls last.
        Null and empty texts have no terms, so they never match. Every row is treated as a separate document or
        query, even if it is a duplicate or has a null id. Other columns are ignored, and the result is empty
        if either input is empty.
        """
        spark = queries.sparkSession
        corpus_stats = (
            self.entries.selectExpr("explode(lengths) AS n")
            .selectExpr("count(*)", "nvl(sum(n), 0)")
            .first()
        )
        scorer = Bm25Scorer(k1, b, *corpus_stats)
        keyed_queries = checkpoint(
            queries.select(
                monotonically_increasing_id().alias("query"),
                "item_id",
                _distinct_terms(),
            )
        )
        weighted = checkpoint(
            self._weighted(
                keyed_queries.selectExpr("query", "explode(terms) AS term"),
                scorer.n_docs,
            )
        )
        n_blocks = -(-weighted.count() // terms_per_block)

        results = [
            create_local_df(
                spark, [], "query bigint, doc_id bigint, score bigint, rank int"
            )
        ]
        for block_id in range(n_blocks):
            block = QueryBlock(
                weighted.where(
                    f"pmod(xxhash64(query), {n_blocks}) = {block_id}"
                ).toArrow(),
                scorer,
            )
            results.append(materialize(self._search_block(block, k).drop("id")))
        return (
            union_all(results)
            .join(keyed_queries, "query")
            .select("item_id", "rank", "doc_id", "score")
        )

    def _weighted(self, query_terms: DataFrame, n_docs: int) -> DataFrame:
        """Add the IDF ``weight`` to query terms, keeping those that occur in the corpus and have a positive weight."""
        doc_freqs = self.entries.where("terms IS NOT NULL").selectExpr(
            "inline(arrays_zip(terms, holders)) AS (term, df)"
        )
        matched_freqs = join_lookup(
            doc_freqs, query_terms.select("term").distinct(), "term", "left_semi"
        )
        idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(df) + 1))) AS weight"
        return query_terms.join(
            matched_freqs.groupBy("term").agg(expr(idf_expr)).where("weight > 0"),
            "term",
        )

    def _search_block(self, block: QueryBlock, k: int) -> DataFrame:
        signatures = self.entries.select("ids", "lengths", "slices").dropna()
        n_initial = CANDIDATES_PER_RESULT * k
        initial_candidates = _top_k_per_query(
            signatures.mapInArrow(
                partial(block.highest_bounds, n_initial), _SCORE_SCHEMA
            ),
            n_initial,
        )
        thresholds = (
            _top_k_per_query(self._scored(initial_candidates, block), k)
            .where(f"rank = {k}")
            .select("query", "score")
            .toArrow()
        )
        candidates = signatures.mapInArrow(
            partial(block.bounds_reaching, block.per_query(thresholds, default=1)),
            _SCORE_SCHEMA,
        )
        return _top_k_per_query(self._scored(candidates, block), k)

    def _scored(self, candidates: DataFrame, block: QueryBlock) -> DataFrame:
        """Score candidates exactly. Each text is joined once to its list of queries, which the block size bounds."""
        queries_by_doc = checkpoint(
            candidates.groupBy("id").agg(collect_set("query").alias("queries"))
        )
        n_pairs = queries_by_doc.selectExpr("nvl(sum(size(queries)), 0)").first()[0]
        texts = join_lookup(self.texts, queries_by_doc, "id", lookup_rows=n_pairs)
        return texts.mapInArrow(block.exact_scores, f"{_SCORE_SCHEMA}, doc_id bigint")


class QueryBlock:
    """A size-bounded table of ``query``, ``term`` and ``weight`` that is sent to every task."""

    def __init__(self, weighted: pa.Table, scorer: Bm25Scorer):
        weighted = weighted.sort_by("query")
        query_ids = weighted["query"].to_numpy()
        terms = weighted["term"].combine_chunks().dictionary_encode()
        self.bounds = np.append(
            np.flatnonzero(run_start_mask(query_ids)), len(query_ids)
        )
        self.queries = query_ids[self.bounds[:-1]]
        self.weights = weighted["weight"].to_numpy()
        self.scoring = scorer
        self.vocabulary = terms.dictionary
        self.terms = terms.indices.to_numpy()
        self.hashes = hash_terms(self.vocabulary)[self.terms]

    def per_query(self, scores: pa.Table, default: int) -> np.ndarray:
        """Return the ``score`` of each query in the block, using ``default`` for those missing from ``scores``."""
        values = np.full(len(self.queries), default)
        values[self.queries.searchsorted(scores["query"].to_numpy())] = scores[
            "score"
        ].to_numpy()
        return values

    def highest_bounds(
        self, limit: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``limit`` documents by upper bound among a partition's signature blocks."""
        top_ids, top_bounds = np.zeros((2, len(self.queries), limit), np.int64)
        for query_slice, ids, bounds in self._upper_bounds(batches):
            all_ids = np.hstack(
                [top_ids[query_slice], np.broadcast_to(ids, bounds.shape)]
            )
            all_bounds = np.hstack([top_bounds[query_slice], bounds])
            top_indices = np.argpartition(all_bounds, -limit, axis=1)[:, -limit:]
            top_ids[query_slice], top_bounds[query_slice] = (
                np.take_along_axis(values, top_indices, 1)
                for values in (all_ids, all_bounds)
            )
        nonzero = top_bounds.nonzero()
        yield pa.record_batch(
            {
                "query": self.queries[nonzero[0]],
                "id": top_ids[nonzero],
                "score": top_bounds[nonzero],
            }
        )

    def bounds_reaching(
        self, thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every query-document pair whose upper bound is at least the query's threshold."""
        for query_slice, ids, bounds in self._upper_bounds(batches):
            query_idx, doc_idx = np.nonzero(bounds >= thresholds[query_slice, None])
            if len(query_idx):
                yield pa.record_batch(
                    {
                        "query": self.queries[query_slice][query_idx],
                        "id": ids[doc_idx],
                        "score": bounds[query_idx, doc_idx],
                    }
                )

    def exact_scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Score each text against the queries in its ``queries`` column and yield the positive scores."""
        for chunk in _iter_chunks(batches):
            counts = TermCounts(chunk["text"])
            vocab_ids = (
                pc.index_in(self.vocabulary, counts.vocabulary)
                .fill_null(-1)
                .to_numpy()[self.terms]
            )
            length_norms = self.scoring.damping(counts.lengths)
            text_idx = pc.list_parent_indices(chunk["queries"]).to_numpy()
            query_idx = self.queries.searchsorted(chunk["queries"].flatten().to_numpy())
            query_lengths = np.diff(self.bounds)[query_idx]
            scores = np.zeros(len(query_idx), np.int64)
            for start, end in iter_chunk_ranges(query_lengths, TERMS_PER_BLOCK):
                term_idx = concat_ranges(
                    self.bounds[query_idx[start:end]], query_lengths[start:end]
                )
                pair_idx = np.repeat(np.arange(start, end), query_lengths[start:end])[
                    vocab_ids[term_idx] >= 0
                ]
                term_idx = term_idx[vocab_ids[term_idx] >= 0]
                tf_scores = self.scoring.saturation(
                    counts.frequencies(text_idx[pair_idx], vocab_ids[term_idx]),
                    length_norms[text_idx[pair_idx]],
                )
                np.add.at(scores, pair_idx, self.weights[term_idx] * tf_scores)
            ids = chunk["id"].take(text_idx)
            doc_ids = chunk["doc_id"].take(text_idx)
            scored = pa.record_batch(
                {
                    "query": self.queries[query_idx],
                    "id": ids,
                    "score": scores,
                    "doc_id": doc_ids,
                }
            )
            yield scored.filter(scores > 0)

    def _upper_bounds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each signature block and chunk of queries, yield the query slice, document ids and upper bound matrix."""
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            ids, lengths = (
                block[name].flatten().to_numpy() for name in ("ids", "lengths")
            )
            slices = block["slices"][0].as_buffer()
            length_norms = self.scoring.damping(lengths)
            for start, end in iter_chunk_ranges(
                np.maximum(np.diff(self.bounds), 32), TERMS_PER_PRODUCT
            ):
                yield slice(start, end), ids, self._slice_sums(
                    self.bounds[start : end + 1], slices, length_norms
                )

    def _slice_sums(
        self, term_offsets: np.ndarray, slices: pa.Buffer, length_norms: np.ndarray
    ) -> np.ndarray:
        """Compute score upper bounds. If a term's highest tier in a text is t, its tf is at most ``2**(t + 1) - 1``."""
        term_slice = slice(term_offsets[0], term_offsets[-1])
        query_idx = offsets_to_segment_ids(term_offsets)
        sums = np.zeros((len(term_offsets) - 1, len(length_norms)), np.int64)
        for tier, (term_idx, matches) in enumerate(
            find_candidate_texts(slices, len(length_norms), self.hashes[term_slice])
        ):
            lower, upper = (
                self.scoring.saturation(2**power - 1, length_norms)
                for power in (tier, tier + 1)
            )
            for start in range(0, len(term_idx), TERMS_PER_PRODUCT):
                chunk = slice(start, start + TERMS_PER_PRODUCT)
                weights = (
                    query_idx[term_idx[chunk]] == np.arange(len(sums))[:, None]
                ) * self.weights[term_slice][term_idx[chunk]]
                # With this few weights, the sums are exact in float64.
                sums += (weights.astype(float) @ matches[chunk].astype(float)).astype(
                    np.int64
                ) * (upper - lower)
        return sums


def _distinct_terms() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return array_distinct(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias(
        "terms"
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores, reducing per partition, then per group of partitions, then globally."""

    def top_k_by(partition_keys: str, df: DataFrame) -> DataFrame:
        rank = expr(
            f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, id)"
        )
        return df.withColumn("rank", rank).where(f"rank <= {k}")

    salted = scores.withColumn(
        "tasks", spark_partition_id() % math.isqrt(parallelism(scores.sparkSession))
    )
    return top_k_by("query", top_k_by("query, tasks", salted).drop("tasks"))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[start:end]


def _build_index_entries(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        counts, ids = TermCounts(chunk["text"]), chunk["id"].to_numpy()
        blocks = [
            {
                "ids": ids[text_idx],
                "lengths": counts.lengths[text_idx],
                "slices": slices,
            }
            for text_idx, slices in build_signature_blocks(counts)
        ]
        yield pa.RecordBatch.from_pylist(blocks, schema)
        doc_freqs = np.bincount(counts.term).astype(np.int32)
        offsets = np.array([0, len(counts.vocabulary)])
        vocabulary = {
            "terms": to_list_array(counts.vocabulary, offsets),
            "holders": to_list_array(doc_freqs, offsets),
        }
        yield pa.RecordBatch.from_pydict(
            dict.fromkeys(schema.names, [None]) | vocabulary, schema
        )
