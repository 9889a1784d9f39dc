"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output, and the input table directory. Edge cases
are handled as described in :mod:`creditloom.llm`, and empty input produces empty output.
Every stage except the last preserves all input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from creditloom.llm.decontamination import SpacedSeedMatcher
from creditloom.llm.line_dedup import LineIndex
from creditloom.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from creditloom.llm.quality_rules import QualityRules
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.runtime import materialize, release_materialized
from creditloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or mostly boilerplate."""
    return QualityRules.fit(docs).keep(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in its first document only. Retain all rows and recompute ``n_chars``."""
    return (
        LineIndex.build(docs)
        .rewrite(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash cluster. Duplicate rows share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return SpacedSeedMatcher().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix texts and excerpts with source weights cycling through 1, 2 and 3. Texts without words are dropped."""
    return apply_mix_plan(docs, plan_mix(docs, cyclic_weights(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each output as Parquet in the shared directory.

    A stage's output is deleted as soon as the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
