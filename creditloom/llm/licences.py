"""Licence detection with a trained paragraph classifier whose predictions are verified against templates.

A multinomial logistic regression on a paragraph's unigrams and bigrams predicts its licence family, or
``unknown``. Out-of-vocabulary words map to a single token, so the model can detect an unfamiliar name where
a known one is expected. A prediction is confirmed if the paragraph contains most of the n-grams of one of
that family's templates, including the licence name. Scanning takes a single pass with no shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    distinct,
    offsets_to_segment_ids,
)
from creditloom.llm.documents import map_text_chunks, report
from creditloom.llm.fitting import sample_texts
from creditloom.llm.layout import flatten_with_terminator, find_word_boundaries
from creditloom.llm.licence_templates import (
    OOV_TOKEN,
    NOTICE_FORMATS,
    KEYWORDS,
    HARD_NEGATIVES,
    OTHER_LICENCES,
    PROPRIETARY_FAMILY,
    TEMPLATES,
    OOV_LICENCE_NAMES,
)
from creditloom.llm.optimiser import minimise, sigmoid

UNKNOWN = "unknown"
# A line in this length range that ends mid-sentence is treated as hard-wrapped, so its paragraph continues.
WRAPPED_LINE_BYTES = (40, 100)
VARIANTS_PER_FAMILY = 300
WORD_DROPOUT_RATE = 0.04
DUAL_NOTICE_RATE = 0.2
TOLERANCE = 1e-4

_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_SCAN_RESULT_SCHEMA = (
    "notices array<struct<line: bigint, family: string, probability: double, template: string, similarity: double, "
    "confirmed: boolean>>"
)


class TokenizedTexts:
    """A batch of texts split into lower-cased alphanumeric tokens."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bytes = flatten_with_terminator(texts, "\n\n")
        folded = np.frombuffer(
            self.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        self.starts, ends = find_word_boundaries(folded != 0)
        self.words = to_binary_array(
            folded[folded != 0], sizes_to_offsets(ends - self.starts)
        )

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph byte offsets and each paragraph's zero-based starting line within its text."""
        line_offsets = np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])
        line_lengths = np.diff(line_offsets)
        word_counts = np.diff(np.searchsorted(self.starts, line_offsets))
        last_byte = line_offsets[1:] - 2
        ends_sentence = np.isin(
            self.data[last_byte - (self.data[last_byte] == ord("\r"))], list(b".!?:")
        )
        is_wrapped = (
            (line_lengths == line_lengths.clip(*WRAPPED_LINE_BYTES))
            & ~ends_sentence
            & (np.roll(word_counts, -1) > 0)
        )
        first_lines = np.flatnonzero(np.append(True, ~is_wrapped))
        text_lines = np.searchsorted(line_offsets, self.text_bytes)
        return (
            line_offsets[first_lines],
            first_lines
            - text_lines[np.searchsorted(text_lines, first_lines, "right") - 1],
        )


@dataclass(frozen=True)
class NgramVocabulary:
    """A fixed vocabulary of unigrams and bigrams. A unigram's code is its word id; bigram codes are larger.

    Word 0 is ``OOV_TOKEN``, which represents all out-of-vocabulary words and counts only in a bigram with a known word.
    """

    words: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> NgramVocabulary:
        tokens = TokenizedTexts(pa.array([OOV_TOKEN, *texts]))
        words = pc.unique(tokens.words)
        return cls(words, distinct(_encode_ngrams(words, tokens, tokens.text_bytes)[1]))

    def present(
        self, tokens: TokenizedTexts, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse segment-by-n-gram presence matrix as row indices (ascending) and column indices."""
        rows, codes = _encode_ngrams(self.words, tokens, byte_offsets)
        columns = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        return np.divmod(
            distinct((rows * len(self.codes) + columns)[self.codes[columns] == codes]),
            len(self.codes),
        )

    def in_texts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens = TokenizedTexts(pa.array(texts, pa.string()))
        return self.present(tokens, tokens.text_bytes)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier. ``weights`` and ``biases`` have one row per family, with ``unknown`` first.

    ``shares`` has one column per template, in which the template's n-grams have equal weights that sum to 1.
    """

    families: list[str]
    templates: Sequence[tuple[str, str]]
    keywords: Mapping[str, Sequence[str]]
    ngrams: NgramVocabulary
    shares: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    min_probability: float = 0.5
    min_similarity: float = 0.6

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        keywords: Mapping[str, Sequence[str]] = KEYWORDS,
        max_docs: int = 300,
        max_bytes: int = 2**20,
        l2_penalty: float = 0.05,
        seed: int = 0,
    ) -> LicenceModel:
        """Train the classifier on noisy variants of ``templates``, given as (family, notice) pairs.

        ``unknown`` is learned from other licences, hard negatives, and sampled lines that match no template.
        The sample has at most ``max_docs`` texts totalling ``max_bytes``, and may be empty. The temperature and the
        ``unknown`` bias are calibrated on a held-out quarter of the examples and on half of the other licences,
        which are never seen in training. ``keywords`` maps each family to the lower-case words that name it.
        """
        families = [UNKNOWN, *dict(templates)]
        negatives = [
            *_format_unknown_notices([*OTHER_LICENCES[::2], *OOV_LICENCE_NAMES]),
            *((UNKNOWN, text) for text in HARD_NEGATIVES),
        ]
        ngrams = NgramVocabulary.of([text for _, text in [*templates, *negatives]])
        template_weights = np.zeros((len(ngrams.codes), len(templates)), np.float32)
        template_weights.T[ngrams.in_texts([text for _, text in templates])] = 1
        template_weights /= template_weights.sum(axis=0)

        sample = sorted(sample_texts(docs, max_docs, max_bytes).collect())
        lines = [line for row in sample for line in row.text.split("\n")]
        rows, columns = ngrams.in_texts(lines)
        max_similarities = np.max(
            [
                np.bincount(rows, column[columns], len(lines))
                for column in template_weights.T
            ],
            axis=0,
        )
        prose = [
            line
            for line, similarity in zip(lines, max_similarities)
            if similarity < cls.min_similarity
        ]
        examples = _generate_examples(families, [*templates, *negatives], prose, seed)

        held_out = examples[: len(examples) // 4]
        train = examples[len(examples) // 4 :]
        weights, biases = _fit_logistic_regression(
            ngrams, train, len(families), l2_penalty
        )
        labels, texts = zip(
            *held_out,
            *_generate_examples(
                [UNKNOWN], _format_unknown_notices(OTHER_LICENCES[1::2]), [], seed
            ),
        )
        scale, shift = _fit_calibration(
            _compute_logits(weights, biases, *ngrams.in_texts(texts), len(texts)),
            np.array(labels),
        )
        return cls(
            families,
            templates,
            keywords,
            ngrams,
            template_weights,
            scale * weights,
            scale * biases + shift,
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``licence``, the sorted confirmed ``families``, and ``notices`` for each input row.

        A notice is a family predicted for a paragraph. It holds the paragraph's first ``line``, the ``family``, its
        ``probability`` against ``unknown``, the nearest ``template``, its ``similarity``, and a ``confirmed`` flag.
        A paragraph yields one notice for its most probable family and one for each additional confirmed family.

        ``licence`` is the family of the most probable confirmed notice, with ties going to the first. Any licence
        grant takes precedence over a proprietary notice. With no confirmed notice, as for a null or empty text, it is
        ``unknown``. Duplicate rows get the same result, other columns are ignored, and empty input gives empty output.
        """
        sort_key = f"struct(notice.family != '{PROPRIETARY_FAMILY}', notice.probability, -place, notice.family)"
        best_notice = f"array_max(transform(confirmed, (notice, place) -> {sort_key}))"
        return (
            report(docs, map_text_chunks(self._notices, _SCAN_RESULT_SCHEMA))
            .selectExpr("*", "filter(notices, notice -> notice.confirmed) AS confirmed")
            .selectExpr(
                "doc_id",
                f"nvl({best_notice}.family, '{UNKNOWN}') AS licence",
                "array_sort(array_distinct(confirmed.family)) AS families",
                "notices",
            )
        )

    def _notices(self, texts: pa.Array) -> dict[str, list]:
        tokens = TokenizedTexts(texts)
        offsets, start_lines = tokens.paragraphs()
        rows, columns = self.ngrams.present(tokens, offsets)
        logits = _compute_logits(
            self.weights, self.biases, rows, columns, len(offsets) - 1
        )
        log_odds = logits[1:] - logits[0]
        word_offsets = np.searchsorted(tokens.starts, offsets)
        candidates = np.flatnonzero(
            sigmoid(log_odds.max(axis=0)) > self.min_probability
        )

        notices = [[] for _ in range(len(texts))]
        for paragraph, text_idx in zip(
            candidates,
            np.searchsorted(tokens.text_bytes, offsets[candidates], "right") - 1,
        ):
            similarities = self.shares[
                columns[slice(*np.searchsorted(rows, [paragraph, paragraph + 1]))]
            ].sum(axis=0)
            named_families = self._named(
                tokens.words[word_offsets[paragraph] : word_offsets[paragraph + 1]]
            )
            for rank, family_idx in enumerate(
                np.argsort(-log_odds[:, paragraph], kind="stable")
            ):
                if (
                    probability := sigmoid(log_odds[family_idx, paragraph])
                ) <= self.min_probability:
                    break
                family = self.families[1 + family_idx]
                template, similarity = self._nearest_template(
                    family, similarities, family in named_families
                )
                if (confirmed := similarity >= self.min_similarity) or not rank:
                    notices[text_idx].append(
                        (
                            start_lines[paragraph],
                            family,
                            probability,
                            template,
                            similarity,
                            confirmed,
                        )
                    )
        return {"notices": notices}

    def _nearest_template(
        self, family: str, similarities: np.ndarray, is_named: bool
    ) -> tuple[str, float]:
        """Return the family's most similar template and its similarity.

        A template that names its licence scores zero against a paragraph that does not.
        """
        indices = np.flatnonzero([name == family for name, _ in self.templates])
        similarities = similarities[indices] * (
            is_named | ~self._naming_templates[indices]
        )
        return self.templates[indices[similarities.argmax()]][1], round(
            float(similarities.max()), 5
        )

    @cached_property
    def _naming_templates(self) -> np.ndarray:
        return np.array(
            [
                family in self._named(TokenizedTexts(pa.array([text])).words)
                for family, text in self.templates
            ]
        )

    def _named(self, words: pa.Array) -> set[str]:
        """Return the families whose keywords appear in ``words``."""
        family_by_keyword = {
            keyword.encode(): family
            for family, keywords in self.keywords.items()
            for keyword in keywords
        }
        longest_first = b"|".join(
            map(re.escape, sorted(family_by_keyword, key=len, reverse=True))
        )
        matches = re.findall(
            rb"(?<!\S)(?:%s)(?!\S)" % longest_first, b" ".join(words.to_pylist())
        )
        return {family_by_keyword[keyword] for keyword in matches if keyword}


def _encode_ngrams(
    words: pa.Array, tokens: TokenizedTexts, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment id and code of each known unigram and of each bigram with at least one known word."""
    word_ids = pc.index_in(tokens.words, words).fill_null(0).to_numpy().astype(np.int64)
    rows = offsets_to_segment_ids(np.searchsorted(tokens.starts, byte_offsets))
    is_known = word_ids > 0
    bigram_starts = np.flatnonzero(
        (is_known[:-1] | is_known[1:]) & (np.diff(rows) == 0)
    )
    bigram_codes = (word_ids[bigram_starts] + 1) * len(words) + word_ids[
        bigram_starts + 1
    ]
    return np.append(rows[is_known], rows[bigram_starts]), np.append(
        word_ids[is_known], bigram_codes
    )


def _format_unknown_notices(licences: Sequence[str]) -> list[tuple[str, str]]:
    return [
        (UNKNOWN, notice_format.format(name))
        for name in licences
        for notice_format in NOTICE_FORMATS
    ]


def _generate_examples(
    families: list[str], notices: list[tuple[str, str]], prose: list[str], seed: int
) -> list[tuple[int, str]]:
    """Return shuffled (label, paragraph) pairs: the prose, plus notices augmented with word dropout and added prose.

    Some paragraphs contain notices from two families and are emitted once with each label.
    """
    rng = random.Random(seed)
    examples = [(0, line) for line in ["", *prose]]
    notices_by_family = [
        [text for name, text in notices if name == family] for family in families
    ]
    for label, family_notices in enumerate(notices_by_family):
        for variant in range(max(VARIANTS_PER_FAMILY, 8 * len(family_notices))):
            words = [
                word
                for word in family_notices[variant % len(family_notices)].split()
                if rng.random() >= WORD_DROPOUT_RATE
            ]
            if prose and rng.random() < 0.3:
                words.insert(rng.choice([0, len(words)]), rng.choice(prose))
            if label and rng.random() < DUAL_NOTICE_RATE:
                other_label = rng.randrange(1, len(families))
                words.append(rng.choice(notices_by_family[other_label]))
                examples.append((other_label, " ".join(words)))
            examples.append((label, " ".join(words)))
    rng.shuffle(examples)
    return examples


def _compute_logits(
    weights: np.ndarray,
    biases: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.array(
        [
            bias + np.bincount(rows, class_weights[columns], n_rows)
            for class_weights, bias in zip(weights, biases)
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to the logits."""
    probabilities = _softmax(logits)
    one_hot = np.arange(len(logits))[:, None] == labels
    return -np.log(probabilities[one_hot].clip(1e-300)).sum(), probabilities - one_hot


def _fit_logistic_regression(
    ngrams: NgramVocabulary,
    examples: list[tuple[int, str]],
    n_classes: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit per-class weights and biases, with L2 regularisation on both."""
    labels, texts = zip(*examples)
    rows, columns = ngrams.in_texts(texts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params.reshape(n_classes, -1)
        loss, logit_grads = _cross_entropy(
            _compute_logits(coefs[:, 1:], coefs[:, 0], rows, columns, len(texts)),
            np.array(labels),
        )
        gradient = [
            np.append(grad.sum(), np.bincount(columns, grad[rows], len(ngrams.codes)))
            for grad in logit_grads
        ]
        return (
            loss + l2_penalty * (params @ params) / 2,
            np.ravel(gradient) + l2_penalty * params,
        )

    fitted = minimise(
        objective, np.zeros(n_classes * (1 + len(ngrams.codes))), TOLERANCE
    ).reshape(n_classes, -1)
    return fitted[:, 1:], fitted[:, 0]


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a shared logit scale and per-class shifts on held-out labels. Only ``unknown`` is shifted."""
    is_unknown = np.arange(len(logits)) == 0

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _cross_entropy(
            params[0] * logits + params[1] * is_unknown[:, None], labels
        )
        return loss, np.array([(logit_grads * logits).sum(), logit_grads[0].sum()])

    scale, shift = minimise(objective, np.array([1.0, 0.0]))
    return scale, shift * is_unknown
