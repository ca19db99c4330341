"""Corpus jobs: ``job(spark, source_dir)`` reads the corpus tables and returns a DataFrame.

Every job covers all documents and whole texts. A null text counts as empty,
repeated rows each get their own result row, an empty table gives an empty
result, and only the columns a job names are read, so others can't clash.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm import decontaminate, license_scan, minhash_forest, ngram_join, pii, quality_cnn, rule_forest
from starloom.llm import source_mixture, stratified_shards, token_records
from starloom.llm.corpus import add_per_text, corpus_table, keep_where, labelled_sample, one_label_each, stored
from starloom.operators.joins import lookup_join
from starloom.session import scratch_dir

#: Most labelled documents that a classifier is fitted on, and their longest text.
FIT_ROWS, FIT_CHARS = 6000, 20_000
#: A document counts as good from this probability on.
GOOD_SCORE = 0.3


def held_out() -> Column:
    """Whether a document never takes part in fitting: a fifth of the ids, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> quality_cnn.ByteConvNet:
    """The byte network fitted on a bounded sample of labelled documents that aren't held out."""
    short = docs.where(F.length("text") <= FIT_CHARS)
    rows = labelled_sample(short, labels, FIT_ROWS, ~held_out()).collect()
    return quality_cnn.ByteConvNet().fit([r.text for r in rows], np.array([r.quality for r in rows]))


def drop_bad_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier takes for good ones, with all their columns."""
    model = fit_quality_classifier(docs, labels)
    return keep_where(docs, lambda texts: model.score(texts) >= GOOD_SCORE)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is a good one: doc_id, held_out, score, predicted.

    ``held_out`` tells which documents never took part in fitting, so their rows
    show the accuracy to expect on new text.
    """
    docs, labels = (corpus_table(spark, source_dir, t) for t in ("documents", "labels"))
    model = fit_quality_classifier(docs, labels)

    def measure(texts: list[str]) -> dict[str, list]:
        scores = model.score(texts)
        return {"score": scores, "predicted": (scores >= GOOD_SCORE).astype(np.int32)}

    scored = add_per_text(docs, ["doc_id"], "score double, predicted int", measure)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def _listed(spans: list[pii.Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in pii.in_order(spans))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts of plain identifiers, their digest, and all spans.

    ``spans`` also lists identifiers that were disguised, at their place in the
    original text.
    """
    def measure(texts: list[str]) -> dict[str, list]:
        plain = [pii.find_identifiers(t) for t in texts]
        every = [p + pii.find_disguised(t, p) for t, p in zip(texts, plain)]
        counts = {f"n_{kind}": [sum(s.kind == kind for s in p) for p in plain] for kind in pii.KINDS}
        return counts | {"base_sha256": [hashlib.sha256(_listed(p).encode()).hexdigest() for p in plain],
                         "spans": [_listed(s) for s in every]}

    schema = ", ".join([*(f"n_{k} bigint" for k in pii.KINDS), "base_sha256 string", "spans string"])
    return add_per_text(corpus_table(spark, source_dir, "documents"), ["doc_id"], schema, measure)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and copied licence notices in every document."""
    scanner = license_scan.LicenseScanner()

    def measure(texts: list[str]) -> dict[str, list]:
        found = [scanner.scan(t) for t in texts]
        return {"n_words": [f.n_words for f in found], "n_base": [len(f.places) for f in found],
                "first_word": [f.places[0] if f.places else None for f in found],
                "last_word": [f.places[-1] if f.places else None for f in found],
                "base_labels": [",".join(f.phrase_labels) for f in found],
                "labels": [",".join(f.labels) for f in found], "score": [f.score for f in found]}

    schema = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
    return add_per_text(corpus_table(spark, source_dir, "documents"), ["doc_id"], schema, measure)


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether the plain rules and the forest keep it.

    The forest learns from all labelled documents. Texts are read once; what
    follows takes their stored statistics.
    """
    docs, labels = (corpus_table(spark, source_dir, t) for t in ("documents", "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    features = [f"f{i}" for i in range(len(rule_forest.count_rules("").features()))]

    def measure(texts: list[str]) -> dict[str, list]:
        counts = [rule_forest.count_rules(t) for t in texts]
        return {n: [getattr(c, n) for c in counts] for n in names} | {
            "base_failed": [c.failed for c in counts]} | dict(zip(features, zip(*[c.features() for c in counts])))

    schema = ", ".join([*(f"{n} bigint" for n in names), "base_failed boolean", *(f"{f} double" for f in features)])
    counted = lookup_join(add_per_text(docs, ["doc_id"], schema, measure), one_label_each(labels), ["doc_id"])
    rows = stored(counted, "rule-statistics")
    judge = rule_forest.RuleJudge.fit_all(rows.where(F.col("quality").isNotNull()), features)

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array(judge.keeps(rule_forest.matrix(batch.select(features))))
            failed = batch.column("base_failed")
            yield pa.RecordBatch.from_arrays([*batch.select(shown).columns, pc.and_(kept, pc.invert(failed))],
                                             names=[*shown, "kept"])

    shown = ["doc_id", *names, "base_failed"]
    out = T.StructType([*rows.select(*shown).schema, T.StructField("kept", T.BooleanType())])
    return rows.select(*shown, *features).mapInArrow(verdicts, out)


#: Number of output shards, and what a stored record needs besides its text.
SHARDS, RECORD_OVERHEAD = 40, 16


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document goes when the corpus is cut into shards of one mixture.

    Shards differ by one row at most. ``size`` is the stored size in bytes; no
    shard is planned to grow, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = corpus_table(spark, source_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + RECORD_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = stratified_shards.assign_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


#: Sources in name order take these weights in turn; the mix holds this share of all words.
SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes, and into which shards."""
    docs = corpus_table(spark, source_dir, "documents")
    return source_mixture.mixture_report(docs, SOURCE_WEIGHTS, MIX_SHARE, SHARDS)


#: The id that ends each document, and the vocabulary file in the tokenizer folder.
END_ID, VOCABULARY = 1, "word_bpe_49k.json"


def token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, written to record files and read back.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    files = token_records.write_token_records(corpus_table(spark, source_dir, "documents"),
                                              scratch_dir(spark, "token-records"), vocabulary, END_ID)
    return token_records.read_token_records(files)


#: Words in a row that give a benchmark item away.
BENCHMARK_WINDOW = 10


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs, benchmark = (corpus_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.contamination_report(docs, benchmark, BENCHMARK_WINDOW)


#: Documents that share 90 % of their three-word shingles count as copies.
COPIES = ngram_join.Likeness(words=3, percent=90)


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other, directly or over others."""
    return ngram_join.similarity_report(corpus_table(spark, source_dir, "documents"), COPIES)


#: Documents that share 80 % of their four-word shingles are near duplicates.
NEAR_COPIES = ngram_join.Likeness(words=4, percent=80)


def near_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each group to keep."""
    return minhash_forest.near_duplicates(corpus_table(spark, source_dir, "documents"), NEAR_COPIES)
