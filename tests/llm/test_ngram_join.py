from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.ngram_join import Likeness, drop_similar, likely_among, similar_sets, similarity_report
from starloom.llm.shingles import shingle_sets


def shingles(text, length):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = {tuple(lower[i:i + length]) for i in range(len(lower) - length + 1)}
    return runs or ({tuple(lower)} if lower else set())


def brute_force(rows, like):
    """Smallest id reachable for every row, by comparing all pairs."""
    sets = [shingles(t, like.words) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= like.percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)].append(doc_id)
    return sorted((doc_id, len(s), min(least[find(i)])) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def varied(seed, count, words=120, edits=6):
    """Texts that each change up to ``edits`` words of one text."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(words)}" for _ in range(words)]
    texts = []
    for _ in range(count):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(words)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("like", [Likeness(3, 90), Likeness(5, 80)])
def test_components_equal_brute_force(documents_of, like):
    texts = [t for seed, words in enumerate((120, 40, 12, 500, 830, 2000)) for t in varied(seed, 20, words, max(6, words // 25))]
    texts += ["one", "ONE", "one two", "One\ttwo", None, "", " ", "a b c", "a b c d", *texts[:3], "long " * 4000]
    random.Random(5).shuffle(texts)
    docs = documents_of(*texts, ids=[7 * i % 211 for i in range(len(texts))])
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in similarity_report(docs, like).collect()) == brute_force(rows, like)


@pytest.mark.parametrize("like", [Likeness(3, 90), Likeness(5, 80)])
def test_shortened_copies_share_a_fragment(like):
    # Sets are cut at other places from a size of 1.5 ** k on, so copies on both sides of it matter.
    for limit in [1.5 ** k for k in range(4, 21)]:
        for share in range(81, 96, 2):
            for whole in {round(limit * f) for f in (0.98, 1.02, 1.1, 1.2)}:
                words = [f"{share}w{i}" for i in range(whole + like.words - 1)]
                texts = [" ".join(words), " ".join(words[:whole * share // 100 + like.words - 1])]
                a, b = shingle_sets(texts, like.words)
                if 100 * len(b) >= like.percent * len(a):
                    assert np.intersect1d(like.fragments(a), like.fragments(b)).size, (len(a), len(b))


@pytest.mark.parametrize("like", [Likeness(3, 90), Likeness(5, 80), Likeness(2, 50)])
def test_alike_sets_of_any_size_share_a_fragment(like):
    rng = np.random.default_rng(6)
    for size in [*range(1, 40), 160, 800] * 20:
        grams = rng.integers(0, 2 ** 64, 2 * size, dtype=np.uint64)
        gone, new = rng.integers(0, size // 2 + 1, 2)
        both, union = size - gone, size + new
        if 100 * both >= like.percent * union:
            a, b = np.sort(grams[:size]), np.sort(grams[gone:union])
            assert np.intersect1d(like.fragments(a), like.fragments(b)).size, (len(a), len(b))


@pytest.mark.parametrize("size", [5, 12, 160, 800])
def test_unlike_sets_share_no_fragment(size):
    rng = np.random.default_rng(7)
    found = [Likeness(5, 80).fragments(np.sort(rng.integers(0, 2 ** 64, size, dtype=np.uint64))) for _ in range(500)]
    assert len(np.unique(np.concatenate(found))) == sum(map(len, found))


def test_links_are_all_pairs_alike(documents_of):
    like = Likeness(5, 80)
    texts = [*varied(2, 12), *varied(3, 8, 40), "one", "ONE", "", None]
    members, links = similar_sets(documents_of(*texts), like)
    ids = {}
    for r in members.collect():
        ids.setdefault(r.node, []).append(r.doc_id)
    found = [(i, j) for group in ids.values() for i in group for j in group if i < j]
    found += [tuple(sorted((i, j))) for a, b in links.collect() for i in ids[a] for j in ids[b]]
    sets = [shingles(t, like.words) for t in texts]
    assert sorted(found) == [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
                             if i < j and a and b and 100 * len(a & b) >= like.percent * len(a | b)]


def test_all_wanted_rows_and_few_others_reach_the_join(spark):
    rows = spark.range(20_000).withColumn("text_hash", F.xxhash64("id"))
    found = [r.id for r in likely_among(rows, rows.where("id % 100 = 0"), F.col("text_hash")).collect()]
    assert set(found) >= set(range(0, 20_000, 100)) and len(found) < 250


def test_one_document_of_each_group_stays(documents_of):
    like = Likeness(5, 80)
    texts = varied(1, 20) + ["another text of its own that nobody copies", None, "", ""]
    docs = documents_of(*texts, texts[0], texts[20], ids=[*range(len(texts)), 0, 20])
    kept = drop_similar(docs, like)
    assert kept.columns == docs.columns
    groups = {r[2] for r in brute_force(list(enumerate(texts)), like)}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_empty_table(documents_of):
    assert similarity_report(documents_of(), Likeness(3, 90)).count() == 0
    assert drop_similar(documents_of(), Likeness(3, 90)).count() == 0
