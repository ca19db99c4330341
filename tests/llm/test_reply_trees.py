from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starloom.llm import reply_trees

# Made-up turns; several imitate the template's own marks.
TEXTS = ["hello", "", None, "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|> <\\\\s>",
         "back\\slash $1 \\", "<<SYS>> ünïcode 👋 <</SYS>>", "line\nends\n\n", "<|im_start|", "<s><s>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(turns):
    turns = [(role or "", text or "") for role, text in turns]
    learned = "".join(text for role, text in turns if role == "assistant")
    return len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned)


def test_every_text_survives_formatting(spark):
    talks = {0: [("user", t) for t in TEXTS], 1: [("assistant", t) for t in TEXTS],
             2: [("user", "a"), ("assistant", "b")] * 40, 3: [(None, "x")], 4: [("system", None)],
             None: [("user", "no id"), ("assistant", "either")]}
    rows = [(c, i, role, text, 9) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node int")
    found = reply_trees.conversation_digests(table.orderBy(F.rand(1))).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == {c: expected(t) for c, t in talks.items()}


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    table = spark.createDataFrame([(1, 0, "user", "a")] * 3 + [(1, None, "user", "first")], schema)
    row = reply_trees.conversation_digests(table).first()
    assert tuple(row)[1:3] == expected([("user", "first"), *[("user", "a")] * 3])[:2]
    assert reply_trees.conversation_digests(table.limit(0)).count() == 0


def test_escaped_texts_hold_no_control_string(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS if t], "text string")
    for text, hidden, back in texts.select("text", reply_trees.escape(F.col("text")),
                                           reply_trees.unescape(reply_trees.escape(F.col("text")))).collect():
        assert back == text
        assert not any(c in hidden for c in ("<|im_end|>", "<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_best_branches_of_a_tree(spark):
    # 1 has the branches 1-2-4, 1-2-5 and 1-3; 8 and 9 answer each other; 7 answers a missing message.
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 1.0), ("t", 3, 1, 2.0), ("t", 4, 2, 7.0), ("t", 5, 2, 1.0),
            ("t", 8, 9, 5.0), ("t", 9, 8, 5.0), ("u", 7, 6, None)]
    messages = spark.createDataFrame(rows, "tree string, node bigint, parent bigint, score double")
    found = {}
    for r in reply_trees.best_paths(messages, branches=2).orderBy("place").collect():
        found.setdefault((r.tree, r.branch), []).append(r.node)
    assert found == {("t", 1): [1, 2, 4], ("t", 2): [1, 3], ("u", 1): [7]}
