"""Turn trees of replies into conversations for chat training.

A message answers its parent; a message without one, or whose parent is
missing, starts a tree. Self-joins that double their reach each time give every
message its whole path to the root in about log2(depth) rounds. The best-scored
branches of each tree are then walked back the same way and written as one
conversation each.

A conversation is a list of segments, whose texts joined are the formatted
string and whose ``loss`` flags mark what a model should learn to write: the
assistant's own words, without the marks around them. Control strings inside a
message get a backslash after their first character, which reading back takes
out again. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored
from starloom.operators.keys import surrogate_key

_BEGIN, _END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates after their first character; tokenizers may give them meaning.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
#: Turns of one conversation gathered at a time, before whole conversations are.
_TURNS = 1000


def escape(text: Column) -> Column:
    """``text`` in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _in_one_line(role: Column) -> Column:
    """A role without line breaks, from which ``_as_given`` makes the role again."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _as_given(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before.

    Rows follow their turn, null first; rows of one turn follow their role and
    text. Null roles and texts become empty.
    """
    filled = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
    return surrogate_key(filled, ["conv_id", "turn"], "node").select(
        F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text",
        F.length("text").cast("double").alias("score"))


def _same(tree: str, node: str) -> Column:
    return F.col("tree").eqNullSafe(F.col(tree)) & (F.col("above") == F.col(node))


def _jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """How far every message is from its root, and tables of ancestors 1, 2, 4, ... steps up.

    ``depth`` and ``total`` (of scores) cover the messages from this one to its
    root. Each round takes only the messages that haven't reached theirs. Those on
    a loop of replies never do; the rounds end once their reach exceeds the number
    of messages.
    """
    names = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    found = (messages.select("tree", "node", F.col("parent").alias("above"), "score")
             .join(names, _same("t", "n"), "left"))
    found = stored(found.select("tree", "node", F.col("n").alias("above"), F.lit(1).cast("bigint").alias("depth"),
                                F.coalesce("score", F.lit(0.0)).alias("total")), "reply-steps")
    most, done, tables = found.count(), found.where("above is null"), []
    while 2 ** len(tables) <= 2 * most:
        below = found.where("above is not null")
        if below.isEmpty():
            break
        tables.append(below.select("tree", "node", "above"))
        upper = done.unionByName(below).select(
            F.col("tree").alias("t"), F.col("node").alias("n"), F.col("above").alias("next"),
            F.col("depth").alias("more"), F.col("total").alias("extra"))
        found = stored(below.join(upper, _same("t", "n")).select(
            "tree", "node", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("extra")).alias("total")), "reply-steps")
        done = done.unionByName(found.where("above is null"))
    return done, tables


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best branches of every tree: tree, branch (from 1), place (from 1), node.

    ``messages`` holds tree, node, parent and score. A branch runs from a root to
    a message that nobody answers; branches rank by their mean score, then by
    their last node. A message in several chosen branches stands in each.
    """
    whole, tables = _jumps(messages)
    answered = messages.select(F.col("tree").alias("t"), F.col("parent").alias("p")).distinct()
    leaves = whole.join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("p")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy((F.col("total") / F.col("depth")).desc(), "node"))
    path = (leaves.withColumn("branch", rank).where(F.col("branch") <= branches)
            .select("tree", "branch", F.col("depth").alias("place"), "node"))
    # Each table takes everything found so far 2^k steps up, so all ancestors are reached once.
    for k in reversed(range(len(tables))):
        step = tables[k].select(F.col("tree").alias("t"), F.col("node").alias("n"), "above")
        up = path.join(step, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
        path = stored(path.unionByName(up.select("tree", "branch", (F.col("place") - 2 ** k).alias("place"),
                                                 F.col("above").alias("node"))), "reply-paths")
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: tree, branch, segments (text, loss)."""
    path = best_paths(messages, branches).withColumnsRenamed({"tree": "t", "node": "n"})
    turns = messages.join(path, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = escape(_in_one_line(F.col("role")))
    written = F.array(segment(F.concat(F.lit(_BEGIN), role, F.lit("\n")), F.lit(False)),
                      segment(escape(F.col("text")), F.col("role") == "assistant"),
                      segment(F.lit(_END), F.lit(False)))
    # Long conversations are put together in stretches first, so no task sorts all their turns.
    stretch = F.floor(F.col("place") / _TURNS)
    in_order = lambda key: F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(key, "segments"))),
                                                 lambda s: s["segments"]))
    return (turns.select("tree", "branch", "place", stretch.alias("stretch"), written.alias("segments"))
            .groupBy("tree", "branch", "stretch").agg(in_order("place").alias("segments"))
            .groupBy("tree", "branch").agg(in_order("stretch").alias("segments")))


def read_turns(formatted: Column) -> Column:
    """Roles and texts back from a formatted string."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    body = lambda t: F.substring(t, F.lit(len(_BEGIN) + 1), F.length(t))
    return F.transform(F.transform(turns, body), lambda t: F.struct(
        _as_given(unescape(F.substring_index(t, "\n", 1))).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe it as read back from the formatted output.

    One row per conv_id: its turns and their digest, the characters under the
    loss mask and theirs, and the length of the formatted string.
    """
    written = format_conversations(threads(conversations)).select(
        F.col("tree").alias("conv_id"), F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    read = written.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
