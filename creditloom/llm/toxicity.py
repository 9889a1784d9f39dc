"""Toxicity scoring with a linear model on character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning (2012), with a logistic loss and within-word n-grams. Spark counts the
training n-grams and selects those associated with the label; only their presence is collected to the driver.
In both training and scoring, a text's score is the maximum over its overlapping passages, so benign text
cannot dilute a toxic passage. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, log, try_divide

from creditloom.llm.arrays import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    concat_ranges,
    offsets_to_segment_ids,
)
from creditloom.llm.documents import (
    CHUNK_BYTES,
    iter_chunk_ranges,
    map_text_chunks,
    report,
)
from creditloom.llm.fitting import collect_encoded, flatten, sample_texts
from creditloom.llm.optimiser import log_loss, minimise, sigmoid
from creditloom.runtime import checkpoint

NGRAM_LENGTHS = range(3, 11)
HASH_BITS = 22
# An odd multiplier near 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Length normalisation: beyond this many characters, longer passages need more predictive n-grams for the same score.
DAMPING_LENGTH = 1_000
# Number of characters between passage starts. Each passage is two strides long.
PASSAGE_STRIDE = 2_000
# Number of (passage, n-gram) pairs processed at a time during training.
PAIRS_PER_STEP = 2**18

# The concatenated feature indices of all passages, then each passage's n-gram count and damping factor.
_ENCODED_SCHEMA = "columns array<int>, sizes array<int>, damping array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram hashes in ascending order, with their log-count ratios and coefficients."""

    ngrams: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = 16_000,
        max_bytes: int = 2**26,
        min_chi_square: float = 20.0,
        penalty: float = 1.0,
    ) -> ToxicityModel:
        """Train on up to ``max_docs`` texts, at most ``max_bytes`` in total, marked 1 (toxic) or 0 in ``labels``.

        Only n-grams whose chi-square statistic reaches ``min_chi_square`` are used, because spurious n-grams
        would otherwise add up in long texts. With no labels every score is 0.5; with a single class, every
        score is biased towards that class.
        """
        sample = checkpoint(sample_texts(docs, max_docs, max_bytes, labels))
        ngrams, ratios = _log_count_ratios(sample, min_chi_square)
        examples = collect_encoded(
            sample, map_text_chunks(partial(_encode, ngrams), _ENCODED_SCHEMA)
        )
        (feature_ids, _), (sizes, _), (damping, text_offsets) = map(
            flatten, examples.columns[-3:]
        )
        targets = examples["label"].to_numpy()
        text_ids = offsets_to_segment_ids(text_offsets)
        offsets = sizes_to_offsets(sizes)
        chunks = [
            (slice(a, b), feature_ids[offsets[a] : offsets[b]])
            for a, b in iter_chunk_ranges(sizes, PAIRS_PER_STEP)
        ]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = ratios * params[1:]
            logits = damping.copy()
            weight_grads = np.zeros(len(ngrams))
            for rows, features in chunks:
                logits[rows] *= np.bincount(
                    offsets_to_segment_ids(sizes_to_offsets(sizes[rows])),
                    weights[features],
                    len(sizes[rows]),
                )
            max_logits = np.maximum.reduceat(logits, text_offsets[:-1])
            loss, text_grads = log_loss(params[0] + max_logits, targets)
            # Split each text's gradient evenly among the passages tied for the maximum.
            is_max = logits == max_logits[text_ids]
            passage_grads = (
                damping
                * is_max
                * (text_grads / np.bincount(text_ids, is_max))[text_ids]
            )
            for rows, features in chunks:
                weight_grads += np.bincount(
                    features, np.repeat(passage_grads[rows], sizes[rows]), len(ngrams)
                )
            gradient = np.append(text_grads.sum(), ratios * weight_grads)
            return loss + penalty * (params @ params) / 2, gradient + penalty * params

        fitted_params = minimise(objective, np.zeros(1 + len(ngrams)))
        return cls(ngrams, ratios, fitted_params[1:], float(fitted_params[0]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        The highest-scoring passage sets the score. A null or empty text scores like one with no selected n-grams.
        Duplicate rows each get the same result, other columns are ignored, and empty input gives empty output.
        """
        return report(docs, map_text_chunks(self._scores, "score double"))

    def _scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        passage_ids, hashes, damping, text_offsets = _passage_ngrams(self.ngrams, texts)
        weights = (self.ratios * self.coefficients)[
            np.searchsorted(self.ngrams, hashes)
        ]
        logits = damping * np.bincount(passage_ids, weights, len(damping))
        return {
            "score": sigmoid(
                self.intercept + np.maximum.reduceat(logits, text_offsets[:-1])
            )
        }


def _log_count_ratios(
    sample: DataFrame, min_chi_square: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected n-grams and the log ratio of their relative frequencies in toxic and non-toxic texts."""
    n, toxic_rate = sample.agg(count("*"), avg("label")).first()
    if not n or toxic_rate in (0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    ngrams_col = map_text_chunks(_extract_text_ngrams, "ngrams array<int>")["ngrams"]
    occurrences_df = sample.select("label", explode(ngrams_col).alias("ngram"))
    counts_df = checkpoint(
        occurrences_df.groupBy("ngram").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
    )
    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = counts_df.agg(F.sum(toxic + 1), F.sum(clean + 1)).first()
    variance = (
        (toxic + clean) * (1 - (toxic + clean) / n) * toxic_rate * (1 - toxic_rate)
    )
    stats_df = counts_df.select(
        "ngram",
        log((toxic + 1) / total_toxic / ((clean + 1) / total_clean)).alias("ratio"),
        F.round(
            try_divide((toxic - (toxic + clean) * toxic_rate) ** 2, variance), 6
        ).alias("chi_square"),
    )
    # Safe to collect: the row count is bounded by the size of the hash space.
    selected = (
        stats_df.filter(col("chi_square") >= min_chi_square).toArrow().sort_by("ngram")
    )
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _extract_text_ngrams(texts: pa.Array) -> dict[str, object]:
    text_ids, hashes = _distinct_ngrams(None, *_concat_texts(texts))
    return {
        "ngrams": to_list_array(
            hashes.astype(np.int32),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )
    }


def _encode(wanted: np.ndarray, texts: pa.Array) -> dict[str, object]:
    passage_ids, hashes, damping, text_offsets = _passage_ngrams(wanted, texts)
    return {
        "columns": to_list_array(
            np.searchsorted(wanted, hashes).astype(np.int32),
            np.searchsorted(passage_ids, text_offsets),
        ),
        "sizes": to_list_array(
            np.bincount(passage_ids, minlength=len(damping)).astype(np.int32),
            text_offsets,
        ),
        "damping": to_list_array(damping, text_offsets),
    }


def _passage_ngrams(
    wanted: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (passage, n-gram) pairs, each passage's damping factor, and each text's passage offsets.

    An n-gram belongs to the passages it starts in. Each stride is hashed once and counted in both that overlap it.
    """
    joined, lengths = _concat_texts(texts)
    stride_counts = -(-lengths // PASSAGE_STRIDE)
    offsets = PASSAGE_STRIDE * concat_ranges(
        np.zeros_like(stride_counts), stride_counts
    )
    remaining = np.repeat(lengths, stride_counts) - offsets
    stride_ids, hashes = _distinct_ngrams(
        wanted, joined, np.minimum(remaining, PASSAGE_STRIDE)
    )

    is_passage_start = (offsets == 0) | (remaining > PASSAGE_STRIDE)
    parent_passages = (np.cumsum(is_passage_start) - 1)[
        np.stack([stride_ids, stride_ids - (offsets[stride_ids] > 0)])
    ]
    passage_ids, hashes = np.divmod(
        distinct((parent_passages << HASH_BITS | hashes).ravel()), 2**HASH_BITS
    )
    unpadded_lengths = np.minimum(remaining[is_passage_start] - 2, 2 * PASSAGE_STRIDE)
    return (
        passage_ids,
        hashes,
        (1 + unpadded_lengths / DAMPING_LENGTH) ** -0.5,
        sizes_to_offsets(np.maximum(stride_counts - 1, 1)),
    )


def _concat_texts(texts: pa.Array) -> tuple[str, np.ndarray]:
    """Lower-case and concatenate the texts, each padded with a space on both sides; also return the padded lengths."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    return "".join(padded), np.array([len(text) for text in padded], np.int64)


def _distinct_ngrams(
    wanted: np.ndarray | None, joined: str, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (span index, n-gram hash) pairs for spans of these sizes, filtered to ``wanted`` if given."""
    is_wanted = np.full(2**HASH_BITS, wanted is None)
    if wanted is not None:
        is_wanted[wanted] = True
    pairs = []
    for span_ids, hashes, within_word in _iter_ngram_hashes(joined, sizes):
        matches = np.flatnonzero(is_wanted.take(hashes) & within_word)
        pairs.append(
            distinct(span_ids[matches].astype(np.int64) << HASH_BITS | hashes[matches])
        )
    return np.divmod(distinct(np.concatenate(pairs)), 2**HASH_BITS)


def _iter_ngram_hashes(
    joined: str, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, in chunks, the span each n-gram starts in, its hash, and whether it is free of interior spaces."""
    span_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    for start in range(0, len(joined), CHUNK_BYTES):
        chunk = slice(start, start + CHUNK_BYTES + max(NGRAM_LENGTHS))
        code_points = np.maximum(
            np.frombuffer(joined[chunk].encode("utf-32-le"), np.uint32), ord(" ")
        )
        is_word_char = code_points != ord(" ")
        hashes = code_points * HASH_MULTIPLIER
        hashes = (hashes[:-1] ^ code_points[1:]) * HASH_MULTIPLIER
        within_word = is_word_char[1:]
        for length in NGRAM_LENGTHS:
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * HASH_MULTIPLIER
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
            yield span_ids[chunk], hashes >> (32 - HASH_BITS), within_word
