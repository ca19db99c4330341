from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from starloom.llm.minhash_forest import near_duplicates, neighbour_pairs, signatures
from starloom.llm.ngram_join import Likeness, similarity_report
from tests.llm.test_ngram_join import brute_force, varied

LIKE = Likeness(4, 80)


def test_components_equal_brute_force(documents_of):
    texts = [t for seed, words in enumerate((120, 40, 12, 500, 830, 2000)) for t in varied(seed, 20, words, max(6, words // 25))]
    texts += ["one", "ONE", "one two", "One\ttwo", None, "", " ", "a b c", "a b c d", *texts[:3], "long " * 4000]
    random.Random(5).shuffle(texts)
    docs = documents_of(*texts, ids=[7 * i % 211 for i in range(len(texts))])
    found = near_duplicates(docs, LIKE).collect()
    assert sorted(tuple(r)[:3] for r in found) == brute_force([(r.doc_id, r.text) for r in docs.collect()], LIKE)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_equal_those_of_the_exact_join(corpus):
    docs = corpus("documents")
    assert sorted(tuple(r)[:3] for r in near_duplicates(docs, LIKE).collect()) == sorted(
        tuple(r) for r in similarity_report(docs, LIKE).collect())


def test_signatures_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(4)
    grams = rng.integers(0, 2 ** 64, 1000, dtype=np.uint64)
    a, b, none = signatures([grams[:900], grams[100:], grams[:0]])
    assert abs((a == b).mean() - 0.8) < 0.1 and (none == np.iinfo(np.uint64).max).all()


def test_neighbours_name_every_set_that_shares_half_a_signature(spark):
    # Signatures made up for the test, few enough to repeat across partitions.
    sets = [(i, [i * 7 % 13, i % 5], [i % 3, i % 2]) for i in range(400)]
    found, halves = defaultdict(set), defaultdict(set)
    for i, high, _ in sets:
        for tree, half in enumerate(high):
            halves[tree, half].add(i)
    pairs = neighbour_pairs(spark.createDataFrame(sets, "node bigint, high array<bigint>, low array<bigint>"))
    for a, b, fragment in pairs.where("fragment is not null").collect():
        found[fragment] |= {a, b}
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, halves.values()))


def test_empty_table(documents_of):
    assert near_duplicates(documents_of(), LIKE).count() == 0
