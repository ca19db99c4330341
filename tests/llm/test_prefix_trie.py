from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starloom.llm.prefix_trie import NODE_COLUMNS, prefix_trie
from starloom.llm.radix_tree import INDEXED, LISTED, Node, insert


def brute_force(conversations):
    """Nodes of conversations (id -> turns) from all their beginnings."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


def trie_of(spark, conversations, partitions=None):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node string")
    found = prefix_trie(spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"), turns)
    assert found.columns == NODE_COLUMNS
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_brute_force(spark, seed):
    # Made-up talk with few different turns, so that beginnings repeat; half of all say the same.
    rng = random.Random(seed)
    said = [("user", "hello there you"), ("assistant", "hello there you"), ("user", ""), ("", "a b"), ("user", "é\u00a0x  y\n")]
    same = [rng.choice(said) for _ in range(9)]
    conversations = {c * 7 % 401: same if rng.random() < 0.5 else [rng.choice(said) for _ in range(rng.randrange(7))]
                     for c in range(150)}
    # str.split() also splits at the no-break space, which the trie takes for a letter.
    expected = brute_force({c: [(r, t.replace("\u00a0", "_")) for r, t in turns] for c, turns in conversations.items()})
    assert trie_of(spark, conversations) == expected


def test_long_and_single_conversations(spark):
    long = [("user", f"turn {i}") for i in range(700)]
    conversations = {5: long, 3: long[:400] + [("user", "else")], 9: []}
    got = trie_of(spark, conversations)
    assert len(got) == 702 and max(r[1] for r in got) == 700
    assert [r for r in got if r[1] == 0] == [(3, 0, None, 3, 1, 2, 800, hashlib.sha256(b"9").hexdigest())]


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "b"), (2, 3, "", ""), (None, 1, "user", "lost")],
                                  "conv_id bigint, turn bigint, role string, text string")
    every = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id bigint")
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(every, turns).collect()) == [
        (1, 0, 2), (1, 1, 2), (1, 2, 1)]
    assert prefix_trie(every.limit(0), turns.limit(0)).isEmpty()


def test_tree_keeps_every_key_while_its_nodes_grow():
    tree, keys = Node(b""), [bytes([a, b]) + b"tail" * (b % 3) for a in range(0, 256, 3) for b in range(0, a + 1, 5)]
    random.Random(2).shuffle(keys)
    for value, key in enumerate(keys):
        insert(tree, key, value)
    found, waiting, layouts = {}, [(b"", tree)], set()
    while waiting:
        above, node = waiting.pop()
        kids = list(node.children())
        layouts.add((len(kids) > LISTED) + (len(kids) > INDEXED))
        found.update({value: above + node.label for value in node.ends})
        assert all(node.child(kid.label[0]) is kid for kid in kids)
        waiting += [(above + node.label, kid) for kid in kids]
    assert found == dict(enumerate(keys)) and layouts == {0, 1, 2}
