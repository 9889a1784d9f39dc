"""Queries that run each corpus operator with production parameters on the full ``documents`` table in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from creditloom.llm.decontamination import SpacedSeedMatcher
from creditloom.llm.language import LanguageModel
from creditloom.llm.licences import LicenceModel
from creditloom.llm.line_dedup import LineIndex
from creditloom.llm.mixing import cyclic_weights, plan_mix
from creditloom.llm.pii import PiiModel
from creditloom.llm.pii_examples import generate_synthetic_examples
from creditloom.llm.quality import QualityModel
from creditloom.llm.quality_rules import QualityRules
from creditloom.llm.repeats import remove_duplicate_substrings
from creditloom.llm.search import SearchIndex
from creditloom.llm.simhash import near_duplicate_groups
from creditloom.llm.toxicity import ToxicityModel
from creditloom.sources.tables import read_table

DECISION_THRESHOLD = 0.3


def licence_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licence family and the supporting paragraphs."""
    docs = read_table(spark, input_dir, "documents")
    return LicenceModel.fit(docs).scan(docs)


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that pass strict format validation."""

    def serialise_spans_sql(spans_col: str) -> str:
        return f"concat_ws(',', transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    redacted = PiiModel.fit(generate_synthetic_examples(spark)).redact(
        read_table(spark, input_dir, "documents")
    )
    count_exprs = (
        f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return redacted.selectExpr(
        "*", "filter(spans, span -> span.certain) AS certain"
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialise_spans_sql('certain')}, 256) AS base_sha256",
        f"{serialise_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    return _held_out_scores(
        spark, input_dir, QualityModel, "quality", _in_fold(0, of=5)
    )


def benchmark_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that overlap the ``benchmark`` table, with the match count, item IDs and maximum match width."""
    overlaps = SpacedSeedMatcher().scan(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    items_sql = "concat_ws(',', cast(item_ids AS array<string>)) AS items"
    max_width_sql = "nvl(array_max(matches.width), 0) AS widest"
    return overlaps.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(starts)) AS n_windows",
        items_sql,
        max_width_sql,
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, input_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document; return removal counts and a digest of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shared_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines found in an earlier document; return line counts and a digest of the remaining text."""
    docs = read_table(spark, input_dir, "documents")
    deduplicated = LineIndex.build(docs).deduplicate(docs)
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    return _held_out_scores(spark, input_dir, ToxicityModel, "toxic", _in_fold(2, of=4))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content fraction and filter decision."""
    docs = read_table(spark, input_dir, "documents")
    return QualityRules.fit(docs).judge(docs).drop("is_content")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), col("lang").alias("lang_pred"), "score"
    )


def benchmark_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each item in the ``benchmark`` table."""
    index = SearchIndex.build(read_table(spark, input_dir, "documents"))
    return index.search(read_table(spark, input_dir, "benchmark"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _held_out_scores(
    spark: SparkSession,
    input_dir: str,
    model_cls: type,
    label_col: str,
    held_out: Column,
) -> DataFrame:
    docs = read_table(spark, input_dir, "documents")
    labels = (
        read_table(spark, input_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    scores = model_cls.fit(docs, labels).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
