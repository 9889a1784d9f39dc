"""Quality scoring using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded from style features
and hashed words, then weighted by an attention layer that is trained jointly with the encoder.
Feature extraction runs in Spark. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
)
from creditloom.llm.documents import WORD, map_text_chunks, report
from creditloom.llm.fitting import collect_encoded, flatten, sample_texts
from creditloom.llm.layout import TextLayout, style_feature_matrix
from creditloom.llm.optimiser import log_loss, minimise, sigmoid

PASSAGE_WORDS = 48
WORD_BUCKETS = 32
ENCODER_DIM = 12
ATTENTION_DIM = 6


class Weights(NamedTuple):
    """Parameters of the passage encoder, the gated attention (two branches and output) and the document classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([np.ravel(param) for param in self], dtype=float)

    def refilled(self, values: np.ndarray) -> Weights:
        """Unflatten ``values`` into weights with the same shapes as this instance."""
        chunks = np.split(values, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


class AttentionPooling:
    """A forward pass over bags of passages. Every bag must be non-empty."""

    def __init__(self, weights: Weights, passages: np.ndarray, offsets: np.ndarray):
        self.weights = weights
        self.passages = passages
        self.bag = offsets_to_segment_ids(offsets)
        self.encoded = np.tanh(passages @ weights.encoder + weights.encoder_bias)
        self.content, self.gate = np.tanh(self.encoded @ weights.content), sigmoid(
            self.encoded @ weights.gate
        )
        scores = (self.content * self.gate) @ weights.attention
        exp_scores = np.exp(
            scores - np.maximum.reduceat(scores, offsets[:-1])[self.bag]
        )
        self.attention = (
            exp_scores / np.add.reduceat(exp_scores, offsets[:-1])[self.bag]
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, offsets[:-1]
        )
        self.logits = self.pooled @ weights.classifier + weights.classifier_bias

    def gradient(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate the gradient of the loss from the bag logits to the weights."""
        weights = self.weights
        weighted_grad = (
            grad_logits[self.bag].astype(self.attention.dtype) * self.attention
        )
        grad_scores = weighted_grad * (
            self.encoded @ weights.classifier
            - (self.pooled @ weights.classifier)[self.bag]
        )
        grad_gated = np.outer(grad_scores, weights.attention) * self.gate
        grad_content = grad_gated * (1 - self.content**2)
        grad_gate = grad_gated * self.content * (1 - self.gate)
        grad_encoded = (
            np.outer(weighted_grad, weights.classifier)
            + grad_content @ weights.content.T
            + grad_gate @ weights.gate.T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return Weights(
            encoder=self.passages.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=self.encoded.T @ grad_content,
            gate=self.encoded.T @ grad_gate,
            attention=grad_scores @ (self.content * self.gate),
            classifier=grad_logits @ self.pooled,
            classifier_bias=grad_logits.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = 6_000,
        max_bytes: int = 2**25,
        penalty: float = 0.3,
        tolerance: float = 1e-3,
        seed: int = 0,
    ) -> QualityModel:
        """Train on up to ``max_docs`` texts, at most ``max_bytes`` in total, labelled 1 (good) or 0 in ``labels``.

        With no labels every score is 0.5; with a single class, all scores are biased towards that class.
        """
        init_weights = initial_weights(seed)
        sample = sample_texts(docs, max_docs, max_bytes, labels)
        examples = collect_encoded(
            sample, map_text_chunks(_encode_passages, "passages array<float>")
        )
        if not len(examples):
            return cls(init_weights.refilled(0 * init_weights.flat()))
        (values, offsets), targets = (
            flatten(examples["passages"]),
            examples["label"].to_numpy(),
        )
        n_features = len(init_weights.encoder)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            pooling = AttentionPooling(
                init_weights.refilled(params.astype(np.float32)),
                values.reshape(-1, n_features),
                offsets // n_features,
            )
            loss, grad_logits = log_loss(pooling.logits.astype(float), targets)
            return (
                loss + penalty * (params @ params) / 2,
                pooling.gradient(grad_logits).flat() + penalty * params,
            )

        return cls(
            init_weights.refilled(minimise(objective, init_weights.flat(), tolerance))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of good quality) and per-passage ``attention`` for each row.

        The score depends only on the full text. Null text or text with no words is one empty passage and scores 0.
        Duplicate rows get identical results, other columns are ignored, and empty input yields empty output.
        """
        return report(
            docs, map_text_chunks(self._scores, "score double, attention array<double>")
        )

    def _scores(self, texts: pa.Array) -> dict[str, object]:
        passages, offsets = passage_features(texts)
        pooling = AttentionPooling(self.weights, passages, offsets)
        scores = sigmoid(pooling.logits) * pc.match_substring_regex(
            texts, WORD
        ).to_numpy(zero_copy_only=False)
        # Round because the last bit of a matrix product can vary with the row's position in the chunk.
        return {
            "score": scores.round(9),
            "attention": to_list_array(pooling.attention.round(9), offsets),
        }


def initial_weights(seed: int) -> Weights:
    """Return small random weights to initialise training."""
    n_features = passage_features(pa.array([""]))[0].shape[1]
    branch_shape = (ENCODER_DIM, ATTENTION_DIM)
    shapes = Weights(
        (n_features, ENCODER_DIM),
        ENCODER_DIM,
        branch_shape,
        branch_shape,
        ATTENTION_DIM,
        ENCODER_DIM,
        1,
    )
    rng = np.random.default_rng(seed)
    return Weights(*(rng.normal(0, 0.3, shape) for shape in shapes))


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS``; return their features and per-text row offsets."""
    layout = TextLayout(texts)
    word_counts = np.diff(layout.text_words)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    bag_offsets = sizes_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(bag_offsets)
    passage_starts = (
        layout.text_words[text_ids]
        + (np.arange(len(text_ids)) - bag_offsets[text_ids])
        * word_counts[text_ids]
        // passage_counts[text_ids]
    )
    passage_offsets = np.append(passage_starts, word_counts.sum())

    buckets = (
        np.fromiter(
            map(zlib.crc32, layout.vocabulary.to_numpy(zero_copy_only=False)), np.int64
        )
        % WORD_BUCKETS
    )
    flat_indices = (
        offsets_to_segment_ids(passage_offsets) * WORD_BUCKETS
        + buckets[layout.word_ids]
    )
    term_freqs = (
        np.bincount(flat_indices, minlength=len(text_ids) * WORD_BUCKETS).reshape(
            -1, WORD_BUCKETS
        )
        / PASSAGE_WORDS
    )
    return (
        np.hstack(
            [style_feature_matrix(layout.style(passage_offsets)), term_freqs],
            dtype=np.float32,
        ),
        bag_offsets,
    )


def _encode_passages(texts: pa.Array) -> dict[str, pa.Array]:
    passages, offsets = passage_features(texts)
    return {"passages": to_list_array(passages.ravel(), offsets * passages.shape[1])}
