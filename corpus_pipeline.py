"""From a crawled corpus to training shards, one stored stage after the other.

    from corpus_pipeline import run
    shards = run(spark, "/data/corpus")

The corpus folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontaminate, jobs, ngram_join, source_mixture, stratified_shards
from starloom.llm.corpus import corpus_table, stored

#: Documents that share 80 % of their five-word shingles are near duplicates.
NEAR_DUPLICATES = ngram_join.Likeness(words=5, percent=80)


def drop_bad(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return jobs.drop_bad_documents(docs, corpus_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_similar(docs, NEAR_DUPLICATES)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, source_dir, "benchmark"), jobs.BENCHMARK_WINDOW)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return source_mixture.mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.SHARDS)


def cut_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return stratified_shards.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("quality", drop_bad),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each reads what the one before has stored."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
