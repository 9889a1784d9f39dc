"""PII detection and redaction using gradient-boosted trees over candidate spans.

Candidate generators produce overlapping spans with high recall. Spans that pass strict format validation
are always accepted. The rest are scored on format and context features and compared with a calibrated
threshold per PII type. The trees compile to one SQL expression, so inference needs no UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from creditloom.functions.sql import literal
from creditloom.llm.boosting import BoostedTrees
from creditloom.llm.documents import row_key, text_or_empty, join_annotations
from creditloom.llm.optimiser import log_loss, minimise, sigmoid
from creditloom.llm.pii_candidates import PII_TYPES, candidates, features
from creditloom.runtime import checkpoint

CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII type."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_candidates: int = 40_000,
        precision: float = 0.99,
        n_trees: int = 40,
        depth: int = 4,
    ) -> PiiModel:
        """Train on up to ``max_candidates`` candidates from texts labelled with ``spans`` (``kind``, ``start``, ``end``).

        A quarter of the sample is held out to calibrate the logits (Platt, 1999) and to select, for each PII
        type, the lowest threshold of at least 0.5 that reaches ``precision``. With no training examples,
        the model accepts only ``certain`` spans.
        """
        examples = checkpoint(examples)
        feature_names = list(features())
        true_spans = (
            examples.select(row_key(), inline("spans"))
            .distinct()
            .withColumn("label", lit(1))
        )
        labelled = (
            candidates(examples)
            .join(true_spans, ["row_key", "kind", "start", "end"], "left")
            .fillna(0, "label")
        )
        hashed = labelled.select(
            xxhash64("row_key").alias("draw"),
            array("label", *feature_names).alias("values"),
        )
        rows = hashed.orderBy("draw", "values").limit(max_candidates).collect()
        dataset = np.array([row["values"] for row in rows], float).reshape(
            -1, 1 + len(feature_names)
        )
        held_out, train = np.split(dataset, [int(CALIBRATION_FRACTION * len(dataset))])

        trees = BoostedTrees.fit(train[:, 1:], train[:, 0], n_trees, depth)
        logits = trees.logits(held_out[:, 1:])
        labels = held_out[:, 0]
        slope, offset = _fit_platt_scaling(logits, labels)
        probs = sigmoid(slope * logits + offset)
        type_masks = {
            kind: held_out[:, 1 + feature_names.index(f"is_{kind}")] == 1
            for kind in PII_TYPES
        }
        thresholds = {
            kind: _threshold_for_precision(probs[mask], labels[mask], precision)
            for kind, mask in type_masks.items()
        }
        return cls(trees, slope, offset, thresholds)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``spans`` and the ``redacted`` text, with placeholders such as ``[EMAIL]``, for each row.

        Each span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, ``certain`` and the model's
        ``probability``. Spans are sorted by start, then in ``PII_TYPES`` order. ``certain`` spans are always kept,
        even if they overlap. Any other span is dropped if another contains it; among spans with identical
        offsets, the most probable is kept.
        Null text yields an empty string and no spans. Duplicate rows get identical results, other columns
        are ignored, and empty input yields empty output.
        """
        annotated = join_annotations(
            docs.select("doc_id", row_key(), text_or_empty().alias("text")),
            self._spans(docs),
        )

        def slice_sql(start: str, end: str) -> str:
            return f"concat_ws('', slice(characters, int({start}) + 1, int(greatest({end} - {start}, 0))))"

        segment_sql = f"concat({slice_sql('span.covered', 'span.start')}, '[', upper(span.kind), ']')"
        segments_sql = f"transform(filter(spans, span -> span.end > span.covered), span -> {segment_sql})"
        output_span_sql = (
            "struct(span.start, span.end, span.kind, span.certain, span.probability)"
        )
        return annotated.selectExpr(
            "*", "IF(spans IS NULL, NULL, split(text, '')) AS characters"
        ).selectExpr(
            "doc_id",
            f"coalesce(transform(spans, span -> {output_span_sql}), array()) AS spans",
            f"IF(spans IS NULL, text, concat_ws('', {segments_sql}, {slice_sql('last_end', 'length(text)')})) AS redacted",
        )

    def _spans(self, docs: DataFrame) -> DataFrame:
        """Return the accepted spans of each text that has any; ``covered`` is the maximum end of the preceding spans."""
        logit_sql = f"{literal(self.slope)} * ({self.trees.sql(list(features()))}) + {literal(self.offset)}"
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {literal(threshold)}"
            for kind, threshold in self.thresholds.items()
        )
        scored = checkpoint(candidates(docs)).selectExpr(
            "*", f"1 / (1 + exp(-({logit_sql}))) AS probability"
        )
        accepted = scored.filter(
            f"certain OR probability > CASE kind {threshold_cases} END"
        )
        sort_keys = (
            "start",
            desc("end"),
            desc("certain"),
            desc("probability"),
            "kind_rank",
        )
        preceding_window = (
            Window.partitionBy("row_key")
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        span = struct(
            "start", "kind_rank", "end", "kind", "certain", "probability", "covered"
        )
        return (
            accepted.withColumn(
                "kind_rank", array_position(lit(list(PII_TYPES)), col("kind"))
            )
            .withColumn(
                "covered", coalesce(F.max("end").over(preceding_window), lit(0))
            )
            .filter("certain OR end > covered")
            .groupBy("row_key")
            .agg(
                sort_array(collect_list(span)).alias("spans"),
                F.max("end").alias("last_end"),
            )
        )


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> list[float]:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad_logits = log_loss(params[0] * logits + params[1], targets)
        return loss, np.array([grad_logits @ logits, grad_logits.sum()])

    return minimise(objective, np.array([1.0, 0.0])).tolist()


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that reaches ``precision``, searching from 0.5 in steps of 0.01."""
    return next(
        cutoff
        for cutoff in np.arange(50, 101) / 100
        if (labels - precision)[probs > cutoff].sum() >= 0
    ).item()
