from __future__ import annotations

import hashlib
import re

import pytest

from starloom.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, n):
    """Words, hit words and item ids, by comparing every place with every window."""
    words, hit, names = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        length = min(n, len(item))
        for start in range(len(item) - length + 1) if item else ():
            for at in range(len(words) - length + 1):
                if words[at:at + length] == item[start:start + length]:
                    hit |= set(range(at, at + length))
                    names.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(words), len(hit), len(names), digest, bool(hit)


ITEMS = [(7, "The quick brown fox jumps over"), (10, "Über ALLEN gipfeln ist ruh"), (2, "short one"),
         (3, None), (4, ""), (10, "quick brown fox jumps"), (5, "...")]
TEXTS = ["see the QUICK, brown; fox jumps over it", "über allen gipfeln ist ruh in allen", "a short one here",
         "quick brown fox", None, "", "!!", "short one short one", "Über-Allen gipfeln ist", "short-one" * 3000]


def test_report_equals_brute_force(spark, documents_of):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = decontaminate.contamination_report(documents_of(*TEXTS, *TEXTS[:2]), benchmark, 4).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == {
        i: brute_force(t, ITEMS, 4) for i, t in enumerate(TEXTS + TEXTS[:2])}


def test_large_benchmark_is_scanned_in_parts(spark, documents_of, monkeypatch):
    monkeypatch.setattr(decontaminate, "SET_SIZE", 3)
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = decontaminate.contamination_report(documents_of(*TEXTS), benchmark, 4).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == {i: brute_force(t, ITEMS, 4) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_nothing_to_look_for(spark, documents_of, items):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert not decontaminate.contamination_report(documents_of(*TEXTS), benchmark, 4).where("contaminated").count()
    assert decontaminate.contamination_report(documents_of(), benchmark, 4).count() == 0


def test_documents_or_passages_are_removed(spark, documents_of):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents_of(*TEXTS)
    kept = decontaminate.drop_contaminated(docs, benchmark, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not brute_force(t, ITEMS, 4)[1]}
    cut = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, benchmark, 4).collect()}
    assert cut[0] == "see   it" and cut[2] == "a   here" and cut[3] == "quick brown fox"
    assert cut[4] is None and cut[5] == "" and len(cut) == len(TEXTS)


def test_corpus_equals_brute_force(spark, corpus):
    items = [tuple(r) for r in corpus("benchmark").select("item_id", "text").collect()]
    docs = corpus("documents").select("doc_id", "text").limit(60)
    found = decontaminate.contamination_report(docs, corpus("benchmark"), 10).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == {r.doc_id: brute_force(r.text, items, 10) for r in docs.collect()}
