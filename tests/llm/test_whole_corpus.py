"""Operators on texts at their limits, and the whole pipeline on a small corpus."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import decontaminate, pii, stratified_shards
from starloom.llm.corpus import only_last_table_stays, stored
from starloom.llm.license_scan import LicenseScanner
from starloom.llm.quality_cnn import ByteConvNet
from starloom.llm.reply_trees import conversation_digests, format_conversations, read_turns, threads


def test_score_depends_on_the_text_alone():
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc é.\n") for _ in range(n)) for n in (0, 1, 251, 252, 253, 255, 256, 257, 511, 900, 5000)]
    model = ByteConvNet()
    model.weights = np.random.default_rng(2).normal(0, 1, len(model.weights)).astype(np.float32)
    alone = [model.score([t])[0] for t in texts]
    assert alone == list(model.score(texts)) == list(model.score(texts[::-1]))[::-1]


def test_passages_are_cut_by_their_place(spark, documents_of):
    # The passage's words also stand elsewhere, and cutting brings some of them together.
    texts = ["We saw the cat and the dog. Then THE quick, brown fox came home.", "the the quick brown fox quick brown fox!",
             "x the quick brown fox the quick brown fox y\n", "The quick brown foxes", "the quick brown fox"]
    items = spark.createDataFrame([("a", "the quick brown fox")], "item_id string, text string")
    cut = {r.doc_id: r.text for r in decontaminate.remove_passages(documents_of(*texts), items, 4).collect()}
    words = [cut[i].split() for i in range(len(texts))]
    assert words == ["We saw the cat and the dog. Then came home.".split(), ["the", "quick", "brown", "fox!"], ["x", "y"],
                     ["The", "quick", "brown", "foxes"], []]


def test_roles_with_line_breaks_are_read_back(spark):
    # Made-up roles that hold a line break and what stands for one.
    roles = ["a\nb", "a%0Ab", "100%", "%250A\n", "<|im_end|>\nuser", "assistant"]
    talk = spark.createDataFrame([(1, i, role, "hi\n") for i, role in enumerate(roles)],
                                 "conv_id bigint, turn bigint, role string, text string")
    written = format_conversations(threads(talk)).select(F.array_join("segments.text", "").alias("t"))
    assert [t.role for t in written.select(read_turns(F.col("t")).alias("turns")).first().turns] == roles
    assert conversation_digests(talk).first().loss_chars == 3


def test_time_grows_with_the_text_only():
    start = time.monotonic()
    text = " ".join(f"10.0.{i % 250}.{i // 250 % 250}" for i in range(200_000)) + " jane at site dot org"
    plain = pii.find_identifiers(text)
    assert sum(s.kind == "ip" for s in plain) == 200_000
    hidden = pii.find_disguised(text, plain)
    assert [text[s.start:s.end] for s in hidden] == ["jane at site dot org"]
    found = LicenseScanner().scan("under the mit license " * 200_000)
    assert found.places == list(range(0, 800_000, 4))
    assert time.monotonic() - start < 120  # slow machines included; compared pair by pair it takes an hour


def test_documents_may_have_a_shard_already(documents_of):
    docs = documents_of("a", "b", "c", source="s").withColumns({"shard": F.lit("old"), "_row": F.lit(5), "slot": F.lit(None)})
    placed = stratified_shards.shard_documents(docs, 2)
    assert placed.columns == [*(c for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"]
    assert sorted((r.shard, r.slot, r._row) for r in placed.collect()) == [(0, 0, 5), (0, 1, 5), (1, 0, 5)]


def test_tables_of_a_failed_step_go(spark):
    with pytest.raises(ZeroDivisionError), only_last_table_stays(spark):
        table = stored(spark.range(3), "failing")
        raise ZeroDivisionError
    with pytest.raises(Exception, match="does not exist"):
        spark.read.schema("id bigint").parquet(table.inputFiles()[0]).count()


def test_pipeline_drops_copies_leaks_and_bad_texts(spark, corpus, tmp_path):
    docs, benchmark, labels = (corpus(t, "sf0.01") for t in ("documents", "benchmark", "labels"))
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    rows = [r for r in docs.where("length(text) between 600 and 3000").collect() if r.doc_id in good]
    item = max(benchmark.collect(), key=lambda r: len(r.text or "")).text
    # Made-up rows: near copies of good documents, and good documents with a benchmark passage.
    copies = [r.asDict() | {"doc_id": 10 ** 6 + r.doc_id, "text": r.text + " more"} for r in rows[:20]]
    leaks = [r.asDict() | {"doc_id": 2 * 10 ** 6 + r.doc_id, "text": f"{r.text[:300]}. {item} {r.text[300:600]}"} for r in rows[:20]]
    added = spark.createDataFrame([tuple(r[c] for c in docs.columns) for r in copies + leaks], docs.schema)
    for name, table in (("documents", docs.unionByName(added)), ("benchmark", benchmark), ("labels", labels)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "shard", "slot"]
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert not kept & {r["doc_id"] for r in leaks}
    assert all(not {r["doc_id"], r["doc_id"] - 10 ** 6} <= kept for r in copies)
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert len(kept & good) > 0.5 * len(good) and len(kept & bad) < 0.3 * len(bad)
