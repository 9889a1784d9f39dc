"""Language identification with a byte-level RNN whose per-byte probabilities are mean-pooled over each text."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    when,
)

from creditloom.llm.arrays import (
    sizes_to_offsets,
    flatten_strings,
    to_list_array,
    run_start_mask,
    offsets_to_segment_ids,
)
from creditloom.llm.documents import map_text_chunks, report, text_or_empty
from creditloom.llm.recurrent import PADDING, UNLABELLED, BidirectionalRnn, train
from creditloom.runtime import checkpoint, collect_bounded, create_local_df

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 500
SEQUENCE_BYTES = 64
SEQUENCES_PER_STEP = 96
# Training samples each language in proportion to its text count raised to this power (Conneau et al., 2020).
PRACTICE_POWER = 0.3
# The network processes all texts in a chunk as one batch, which is efficient at around a thousand texts.
CHUNK_BYTES = 2**20

_MODEL_SCHEMA = "languages array<string>, weights array<struct<shape: array<int>, values: array<float>>>, loss double"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its ``languages``, ``network`` (None if there are no languages) and final training ``loss``."""

    languages: list[str]
    network: BidirectionalRnn | None = None
    loss: float | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 1_000,
        bytes_per_language: int = 2**21,
        hidden_units: int = 8,
        steps: int = 600,
        learning_rate: float = 0.02,
        seed: int = 42,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        Each language contributes up to ``docs_per_language`` distinct, untruncated texts totalling at most
        ``bytes_per_language``. They are sampled by hash, so the model does not depend on row order,
        partitioning or duplicates. To ensure every language is learned, rare languages are oversampled, and
        a language whose texts all exceed the byte limit contributes that many bytes from the middle of one.
        The default ``hidden_units`` (per direction) suits a few languages; more units slow down inference.
        """
        sample = _sample_per_language(docs, docs_per_language, bytes_per_language)
        if not len(sample):
            return cls([])
        labels = sample["lang"].combine_chunks().dictionary_encode()
        rng = np.random.default_rng(seed)
        data, bounds = flatten_strings(sample["text"].combine_chunks())
        next_batch = partial(
            _sample_sequences, data, bounds, labels.indices.to_numpy(), rng
        )
        network, losses = train(
            BidirectionalRnn.untrained(hidden_units, len(labels.dictionary), rng),
            next_batch,
            steps,
            learning_rate,
        )
        return cls(labels.dictionary.to_pylist(), network, float(np.mean(losses[-20:])))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted ``lang``, its probability as ``score`` and all ``probabilities`` per row.

        Probabilities follow the order of ``languages``, and ties go to the earlier language. Texts are never
        truncated. Texts that are null, empty or have no letters get ``und`` with score 0, as does every text
        if the model has no languages. Duplicate rows each get a result, extra columns are ignored, and empty
        input gives empty output.
        """
        mean_probs = map_text_chunks(
            self._means, "probabilities array<double>", CHUNK_BYTES
        )
        pooled = docs.select(
            "doc_id",
            mean_probs.alias("pooled"),
            text_or_empty().rlike(LETTER_PATTERN).alias("readable"),
        )
        max_prob = when(col("readable"), array_max("pooled.probabilities"))
        lang_index = array_position("pooled.probabilities", max_prob).cast("int") - 1
        lang = coalesce(
            get(lit([*self.languages, UNDETERMINED]), lang_index), lit(UNDETERMINED)
        )
        score = coalesce(max_prob, lit(0.0))
        return pooled.select(
            "doc_id", lang.alias("lang"), score.alias("score"), "pooled.probabilities"
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the byte ``spans`` with the same predicted ``lang`` per row. Empty texts have no spans."""
        schema_ddl = "spans array<struct<start: bigint, end: bigint, lang: string>>"
        return report(docs, map_text_chunks(self._runs, schema_ddl, CHUNK_BYTES))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row. ``path`` must not already exist."""
        weights = [(param.shape, param.ravel()) for param in self.network or ()]
        create_local_df(
            spark, [(self.languages, weights, self.loss)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        languages, weights, loss = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        params = [
            np.array(values, np.float32).reshape(shape) for shape, values in weights
        ]
        return cls(languages, BidirectionalRnn(*params) if params else None, loss)

    def _means(self, texts: pa.Array) -> dict:
        data, bounds = flatten_strings(texts)
        means = np.zeros((len(texts), len(self.languages)))
        non_empty = np.flatnonzero(np.diff(bounds))
        if self.network and len(data):
            sums = np.add.reduceat(
                self.network.probabilities(data, bounds),
                bounds[non_empty],
                axis=1,
                dtype=float,
            )
            means[non_empty] = (sums / sums.sum(axis=0)).T
        return {
            "probabilities": to_list_array(
                means.ravel(), np.arange(len(texts) + 1) * len(self.languages)
            )
        }

    def _runs(self, texts: pa.Array) -> dict:
        data, bounds = flatten_strings(texts)
        if not (self.network and len(data)):
            return {"spans": [[]] * len(texts)}
        labels = self.network.probabilities(data, bounds).argmax(axis=0)
        text_ids = offsets_to_segment_ids(bounds)
        starts = np.flatnonzero(run_start_mask(text_ids, labels))
        span_offsets = (
            offsets - bounds[text_ids[starts]]
            for offsets in (starts, np.append(starts[1:], len(data)))
        )
        fields = [
            *map(pa.array, span_offsets),
            pa.array(self.languages).take(labels[starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return {"spans": to_list_array(spans, starts.searchsorted(bounds))}


def _sample_per_language(
    docs: DataFrame, docs_per_language: int, bytes_per_language: int
) -> pa.Table:
    """Collect a deterministic sample of texts, stratified by language.

    Candidates are filtered by a hash threshold derived from each language's text count, which avoids
    ranking all of a language's texts in a single task.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    labelled = labelled.filter(col("text").rlike(LETTER_PATTERN)).selectExpr(
        "*", "xxhash64(lang, text) AS key"
    )
    sizes = checkpoint(
        labelled.selectExpr("lang", "key", "octet_length(text) AS size").distinct()
    )
    counts = collect_bounded(sizes.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    with_counts = sizes.join(
        broadcast(create_local_df(docs.sparkSession, counts, "lang string, n bigint")),
        "lang",
    )
    candidates = with_counts.filter(
        f"(key / {2.0**64}D + 0.5) * n <= {2 * docs_per_language + 50}"
    ).drop("n")

    selected = []
    doc_counts = Counter()
    byte_counts = Counter()
    for lang, key, size in sorted(
        candidates.collect(), key=lambda row: (row.size > bytes_per_language, row.key)
    ):
        if doc_counts[lang] < docs_per_language and (
            byte_counts[lang] + size <= bytes_per_language or not doc_counts[lang]
        ):
            selected.append((key,))
            doc_counts[lang] += 1
            byte_counts[lang] += size
    keys = broadcast(create_local_df(docs.sparkSession, selected, "key bigint"))
    start = f"int(greatest(octet_length(text) - {bytes_per_language}, 0) DIV 2) + 1"
    truncated = labelled.join(keys, "key").withColumn(
        "text", expr(f"substr(binary(text), {start}, {bytes_per_language})")
    )
    return (
        truncated.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("key", "ascending")])
    )


def _sample_sequences(
    data: np.ndarray, bounds: np.ndarray, labels: np.ndarray, draws: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a training batch from random offsets in the texts, returning symbols and labels with one sequence per column.

    About half of the sequences switch to a second text partway through, which trains the network to label
    each position individually. The texts must be sorted by label.
    """
    counts = np.bincount(labels)
    weights = counts**PRACTICE_POWER
    label_offsets = sizes_to_offsets(counts)
    languages = draws.choice(
        len(counts), (2, SEQUENCES_PER_STEP), p=weights / weights.sum()
    )
    text_ids = draws.integers(label_offsets[languages], label_offsets[languages + 1])
    ends = bounds[text_ids + 1]
    starts = draws.integers(
        bounds[text_ids], np.maximum(ends - SEQUENCE_BYTES // 2, bounds[text_ids] + 1)
    )
    positions = np.arange(SEQUENCE_BYTES)[:, None]
    switch_points = draws.integers(1, 2 * SEQUENCE_BYTES, SEQUENCES_PER_STEP)
    in_second_text = positions >= switch_points
    byte_indices = (
        np.where(in_second_text, starts[1] - switch_points, starts[0]) + positions
    )
    in_bounds = byte_indices < np.where(in_second_text, ends[1], ends[0])
    symbols = np.where(
        in_bounds, data.take(byte_indices, mode="clip").astype(np.intp), PADDING
    )
    return symbols, np.where(
        in_bounds,
        np.where(in_second_text, labels[text_ids[1]], labels[text_ids[0]]),
        UNLABELLED,
    )
