"""Quality filtering: classify lines as content or boilerplate, and keep documents that are mostly content.

A conditional random field (CRF) labels each line from its style, words, position and neighbouring lines.
It is trained on synthetic pages and on sampled lines that heuristics can label confidently: prose as content
and noise as boilerplate. Optionally, lines shared by many otherwise different texts are also labelled boilerplate.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    to_binary_array,
    distinct,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
)
from creditloom.llm.crf import UNLABELLED, ChainCrf
from creditloom.llm.documents import map_text_chunks, report
from creditloom.llm.fitting import collect_encoded, flatten, sample_texts
from creditloom.llm.layout import CHAR_CLASS_IDS, TextLayout, style_feature_matrix
from creditloom.llm.page_examples import BOILERPLATE, CONTENT, generate_synthetic_pages

WORD_BUCKETS = 2**16

_EXAMPLE_SCHEMA = "looks array<float>, buckets array<int>, words array<int>, hashes array<bigint>, labels array<tinyint>"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, is_content array<boolean>"
)


class LineFeatures:
    """A feature matrix with one row per line: dense style features (``looks``), then sparse hashed words (``buckets``)."""

    # Make NumPy defer ``array @ features`` to __rmatmul__.
    __array_ufunc__ = None

    def __init__(self, looks: np.ndarray, buckets: np.ndarray, words: np.ndarray):
        self.looks = looks.reshape(len(words), -1)
        self.buckets = buckets
        self.words = words
        self.lines = np.repeat(np.arange(len(words)), words)
        self.scales = 1 / np.maximum(words, 1)
        self.shape = (len(words), self.looks.shape[1] + WORD_BUCKETS)

    @classmethod
    def of(cls, layout: TextLayout, style: dict[str, np.ndarray]) -> LineFeatures:
        is_first = np.isin(np.arange(len(style["words"])), layout.text_lines)
        # A single-line text has neither a header nor a footer.
        position_flags = (
            is_first & ~np.roll(is_first, -1),
            np.roll(is_first, -1) & ~is_first,
        )
        dense_features = np.column_stack(
            [style_feature_matrix(style), *position_flags, np.ones_like(is_first)]
        )
        return cls(
            dense_features,
            (_normalized_hashes(layout.vocabulary) % WORD_BUCKETS)[layout.word_ids],
            style["words"],
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        word_weight_sums = np.bincount(
            self.lines, weights[-WORD_BUCKETS:][self.buckets], len(self.words)
        )
        return self.looks @ weights[:-WORD_BUCKETS] + self.scales * word_weight_sums

    def __rmatmul__(self, line_values: np.ndarray) -> np.ndarray:
        bucket_sums = np.bincount(
            self.buckets, np.repeat(self.scales * line_values, self.words), WORD_BUCKETS
        )
        return np.append(line_values @ self.looks, bucket_sums)


@dataclass(frozen=True)
class QualityRules:
    """A CRF line labeller and the thresholds a document must meet to be kept."""

    labeller: ChainCrf
    min_words: int = 10
    max_repeated_percent: int = 20
    min_content_share: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_docs: int = 2_000,
        max_bytes: int = 2**23,
        penalty: float = 0.1,
        common_from: int | None = None,
    ) -> QualityRules:
        """Train the labeller on up to ``max_docs`` texts, at most ``max_bytes`` in total. ``docs`` may be empty.

        Lines found in at least ``common_from`` sampled texts are labelled boilerplate. This can reject short texts
        because of their footers, so leave it unset if line deduplication runs downstream and removes just the footers.
        """
        sampled = collect_encoded(
            sample_texts(docs, max_docs, max_bytes),
            map_text_chunks(_encode_examples, _EXAMPLE_SCHEMA),
        )
        pages = generate_synthetic_pages()
        synthetic = pa.table(
            _encode_examples(
                pa.array(["\n".join(line for _, line in page) for page in pages])
            )
        )
        weak_labels = (
            _relabel_common_lines(sampled, common_from)
            if common_from
            else flatten(sampled["labels"])[0]
        )
        labels = np.append(weak_labels, [label for page in pages for label, _ in page])
        examples = pa.concat_tables(
            [sampled.select(synthetic.column_names).cast(synthetic.schema), synthetic]
        )
        (dense_features, _), (buckets, _), (word_counts, offsets) = (
            flatten(examples[name]) for name in ("looks", "buckets", "words")
        )
        return cls(
            ChainCrf.fit(
                LineFeatures(dense_features.astype(float), buckets, word_counts),
                labels,
                offsets,
                penalty,
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, quality metrics and the filter decision for the full text of each row.

        - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>``
        - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
        - ``n_repeat_words``: words in 5-grams that occur more than once
        - ``base_failed``: the text has too few words or too many repeated words
        - ``is_content``: one flag per line; ``content_share``: the fraction of words in content lines
        - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``

        Null or empty text has one line and zero counts, and is not kept. Ties between line labels resolve to content.
        Duplicate rows get identical results, other columns are ignored, and empty input yields empty output.
        """
        return report(docs, map_text_chunks(self._findings, _METRICS_SCHEMA))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`judge` marks as ``kept``, preserving all columns."""
        return docs.filter(map_text_chunks(self._findings, _METRICS_SCHEMA)["kept"])

    def _findings(self, texts: pa.Array) -> dict[str, object]:
        layout = TextLayout(texts)
        style = layout.style(layout.line_words)
        is_content = self.labeller.decode(
            LineFeatures.of(layout, style), layout.text_lines
        )
        word_counts = np.diff(layout.text_words)
        repeat_counts = segment_sums(layout.repeated_words, layout.text_words)
        content_share = segment_sums(
            style["words"] * is_content, layout.text_lines
        ) / np.maximum(word_counts, 1)
        failed = (word_counts < self.min_words) | (
            100 * repeat_counts > self.max_repeated_percent * word_counts
        )
        continuation_bytes = layout.count_per_text(layout.data >> 6 == 0b10)
        return {
            "n_words": word_counts,
            "word_chars": segment_sums(layout.ends - layout.starts, layout.text_words)
            - continuation_bytes,
            "n_symbols": layout.count_per_text(
                layout.kinds == CHAR_CLASS_IDS["symbol"]
            ),
            "n_dup_lines": segment_sums(layout.repeated_lines, layout.text_lines),
            "n_repeat_words": repeat_counts,
            "base_failed": failed,
            "kept": ~failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "is_content": to_list_array(is_content, layout.text_lines),
        }


def _normalized_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string, ignoring ASCII case and surrounding whitespace and punctuation."""
    normalized = (
        string.lower().strip(b" \t\r\n.,;:!?()'\"")
        for string in strings.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(zlib.crc32, normalized), np.int64, len(strings))


def _encode_examples(texts: pa.Array) -> dict[str, pa.Array]:
    layout = TextLayout(texts)
    style = layout.style(layout.line_words)
    features = LineFeatures.of(layout, style)
    return {
        "looks": to_list_array(
            features.looks.ravel(), layout.text_lines * features.looks.shape[1]
        ),
        "buckets": to_list_array(features.buckets, layout.text_words),
        "words": to_list_array(features.words, layout.text_lines),
        "hashes": to_list_array(
            _normalized_hashes(to_binary_array(layout.data, layout.line_bytes)),
            layout.text_lines,
        ),
        "labels": to_list_array(_heuristic_labels(style), layout.text_lines),
    }


def _relabel_common_lines(sampled: pa.Table, common_from: int) -> np.ndarray:
    """Relabel common lines as boilerplate, unless their texts are mostly common lines, as near duplicates are."""
    (hashes, offsets), (word_counts, _), (labels, _) = (
        flatten(sampled[name]) for name in ("hashes", "words", "labels")
    )
    text_ids, (_, line_ids) = offsets_to_segment_ids(offsets), np.unique(
        hashes, return_inverse=True
    )
    doc_freqs = np.bincount(
        distinct(line_ids * len(offsets) + text_ids) // len(offsets)
    )
    is_common = (doc_freqs[line_ids] >= common_from) & (word_counts > 0)
    common_share = segment_sums(word_counts * is_common, offsets) / np.maximum(
        segment_sums(word_counts, offsets), 1
    )
    in_mostly_unique_texts = np.bincount(
        line_ids, common_share[text_ids]
    ) < 0.5 * np.bincount(line_ids)
    return np.where(is_common & in_mostly_unique_texts[line_ids], BOILERPLATE, labels)


def _heuristic_labels(style: dict[str, np.ndarray]) -> np.ndarray:
    """Label plain prose as content, and menus, symbol noise, all-caps text and keyword stuffing as boilerplate."""
    noise = np.maximum.reduce(
        [style["decorated"], style["stuttered"], style["upper"], style["symbol"]]
    )
    is_prose = (
        (style["words"] >= 5)
        & (noise < 0.2)
        & (style["digit"] < 0.2)
        & (style["capitalised"] < 0.6)
    )
    is_noise = (style["words"] >= 4) & (noise >= 0.4)
    return np.select([is_prose, is_noise], [CONTENT, BOILERPLATE], UNLABELLED).astype(
        np.int8
    )
