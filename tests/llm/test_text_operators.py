"""Operators that look at one text at a time. All personal data here is made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs, pii
from starloom.llm.license_scan import LicenseScanner, TemplateIndex, split_words
from starloom.llm.quality_cnn import ByteConvNet
from starloom.llm.rule_forest import RuleJudge, count_rules

ODD_TEXTS = [None, "", " \n\t", "x", "é" * 5000, "a b " * 30_000, "9" * 60_000, "@" * 20_000, "+1 " * 9000]

BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def by_pattern(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and pii.passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15
    return [(k, *m.span()) for k, p in BASE.items() for m in p.finditer(text) if valid(k, m[0])]


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(3)
    parts = ["a.b", "@", "x-y", ".com", " ", "+1", "(555)", "0123", "10.0.0.1", "256", ".", "4111 1111 1111 1111", "-", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert pii.in_order([pii.Span(*s) for s in by_pattern(text)]) == pii.in_order(pii.find_identifiers(text)), text


@pytest.mark.parametrize("text, found", [
    ("write to ann (at) site [dot] org now", "ann (at) site [dot] org"),
    ("bob at host dot co dot uk", "bob at host dot co dot uk"),
    ("ask jane AT site DOT org today", "jane AT site DOT org"),
    ("ask jane dot doe at site dot org today", "jane dot doe at site dot org"),
    ("ask jane [at] site dot org today", "jane [at] site dot org"),
    ("ask jane at site (Dot) org today", "jane at site (Dot) org"),
    ("ask jane [dot] doe At mail.site dot org today", "jane [dot] doe At mail.site dot org"),
    ("ask jane dot doe (at) site.org today", "jane dot doe (at) site.org"),
    ("from 10 (dot) 0 [dot] 0 (dot) 1 on", "10 (dot) 0 [dot] 0 (dot) 1"),
    ("ok ｊoe@еxаmple.com", "ｊoe@еxаmple.com"),
    ("call plus one five five five one two three four five six", "plus one five five five one two three four five six"),
])
def test_disguises_are_found_at_their_source(text, found):
    spans = pii.find_disguised(text, pii.find_identifiers(text))
    assert [text[s.start:s.end] for s in spans] == [found]


@pytest.mark.parametrize("text", [
    "We met at noon, one two three, and a dot on the map. Look at this.",
    "LOOK AT THE MAP: A DOT STOOD AT THE DOOR. We met AT noon.",
    "Draw a dot at the end, dot by dot, and look at site.org (at noon) for a dot [at most one].",
    "Each red dot at site.org is a shop; the polka dot dress hangs at home.",
])
def test_ordinary_words_are_no_disguise(text):
    assert pii.find_disguised(text, []) == []


@pytest.mark.parametrize("part", ["a dot ", "a(dot)", "a at ", "a at b.", "a@b dot", "a.", "one "])
def test_long_chains_take_linear_time(part):
    start = time.process_time()
    pii.find_disguised(part * 100_000 + " dot ", [])
    assert time.process_time() - start < 10


def test_template_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        templates = {str(k): " ".join(rng.choices("abc", k=rng.randint(1, 8))) for k in range(3)}
        words = split_words(" ".join(rng.choices("abcd", k=25)))
        parts = {tuple(t[i:j]) for t in map(split_words, templates.values())
                 for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        longest = [next((n for n in range(i, 0, -1) if tuple(words[i - n:i]) in parts), 0) for i in range(1, len(words) + 1)]
        ends = [(i + 1, n) for i, n in enumerate(longest) if n and (i + 1 == len(words) or longest[i + 1] <= n)]
        assert [(end, n) for end, n, _ in TemplateIndex(templates).runs(words, 1)] == ends


def test_licence_labels():
    scan = LicenseScanner().scan
    found = scan("x under the MIT license, under-the mit license. CC BY NC")
    assert (found.places, found.phrase_labels, found.score) == ([1, 5, 9], ["cc-by-nc", "mit"], 1.0)
    changed = scan("Redistribution and use in source or binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met")
    assert changed.labels == ["bsd"] and 0.75 <= changed.score < 1
    assert scan("all the rights of use and the license").labels == []


def test_licence_notice_is_located():
    notice = ("Redistribution and use in source or binary forms, with or without modification, are permitted "
              "provided that the following conditions are met")
    found = LicenseScanner().scan(f"Some code of ours. {notice}: see below. All rights reserved.")
    assert found.notices["bsd"][1:] == (4, 24)
    assert found.notices["all-rights-reserved"] == (1.0, 27, 29)


def test_repeated_words_equal_counting():
    rng = random.Random(4)
    for _ in range(300):
        words = rng.choices("ab", k=rng.randrange(20))
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert count_rules(" ".join(words)).n_repeat_words == len(inside)


def _prose(rng, bad):
    words = ["".join(rng.choices(["the", "an", "er", "on", "ti", "re"], k=rng.randint(1, 4))) for _ in range(80)]
    return " ".join(w + rng.choice(["$$$", "###"]) if bad else w for w in words)


def test_classifier_and_forest_tell_junk_from_prose():
    rng = random.Random(5)
    good = np.array([i % 5 > 0 for i in range(500)]).astype(int)
    texts = [_prose(rng, not g) for g in good]
    scores = ByteConvNet(filters=8).fit(texts[:300], good[:300]).score(texts[300:])
    assert ((scores >= 0.3) == good[300:]).mean() > 0.97
    rows = np.array([count_rules(t).features() for t in texts])
    assert (RuleJudge.fit(rows[:300], good[:300]).keeps(rows[300:]) == good[300:]).mean() > 0.95
    assert RuleJudge.fit(rows[:0], good[:0]).keeps(rows).all()


def test_the_forest_learns_from_every_label(spark, tmp_path):
    # Made-up documents. The few bad ones come last by hashed id, behind thousands of good ones.
    rng = random.Random(6)
    prose = {bad: [_prose(rng, bad)[:200] for _ in range(40)] for bad in (False, True)}
    ids = [r.id for r in spark.range(6100).orderBy(F.xxhash64("id")).collect()]
    junk = set(ids[-60:])
    rows = [(i, prose[i in junk][i % 40], int(i not in junk)) for i in ids]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    made.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    made.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in jobs.rule_verdicts(spark, str(tmp_path)).where("not kept").collect()} == junk


def test_held_out_documents_are_scored_well(spark, data_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = [r for r in jobs.quality_scores(spark, f"{data_root}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


@pytest.mark.parametrize("job", ["quality_scores", "personal_data", "license_report", "rule_verdicts"])
def test_odd_texts_get_a_row_each(spark, corpus, documents_of, tmp_path, job):
    documents_of(*ODD_TEXTS, *ODD_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    corpus("labels").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    rows = getattr(jobs, job)(spark, str(tmp_path)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert len({tuple(r)[2:] for r in rows if r.doc_id % len(ODD_TEXTS) == 0}) == 1
