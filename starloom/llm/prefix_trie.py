"""The trie of conversations that begin with the same turns.

Systems that keep the state of a shared beginning process it once, so the trie
tells how much is shared, and where. A turn becomes an id of fixed width: the
digest of its role and text, and its number of words. A conversation's ids
joined are its key. Keys are dealt out in order, each task puts its own into an
adaptive radix tree, and the places in that tree where a turn ends are nodes of
the trie.

As the keys are in order, tasks only have such nodes in common as lead to their
first or last key. All others are complete in their task. The shared ones come
from two paths per task; their counts are added up afterwards.

Turns follow their number, null first; turns of one number follow their ids. Null
roles and texts count as empty, and rows without a conversation are left out. A
conversation may have no turns; it then ends at the root. One conversation is one
key, and a task takes it whole.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored
from starloom.llm.radix_tree import Node, insert
from starloom.session import shuffle_partitions

#: Bytes of a turn's digest and of its number of words, which are its id.
DIGEST, WORDS = 16, 4
WIDTH = DIGEST + WORDS
#: About how many turns one task puts into its tree.
TURNS_PER_TASK = 200_000
#: Rows that a task hands over at once.
_BATCH = 20_000

_PART = pa.schema([*((n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "saved_tokens", "words")),
                   ("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64())),
                   *((n, pa.string()) for n in ("node", "parent", "path"))])
_PART_DDL = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'bigint' if f.type == pa.int64() else 'array<bigint>'}"
                      for f in _PART)
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn in hexadecimal digits."""
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(words), 2 * WORDS, "0"))


def conversation_keys(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its key."""
    filled = lambda c: F.coalesce(c, F.lit(""))
    ids = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id(filled("role"), filled("text")).alias("id"))
                                                    .alias("turn"))
    in_order = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"])
    joined = ids.groupBy("conv_id").agg(F.array_join(in_order, "").alias("ids"))
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    return every.join(joined, "conv_id", "left").select("conv_id", F.unhex(filled("ids")).alias("key"))


class _Turn:
    """A node of the trie, as far as one task knows it."""

    __slots__ = ("parent", "depth", "words", "first", "members", "children", "leaves", "saved", "ends", "paths", "digest")

    def __init__(self, parent: "_Turn | None", ident: bytes) -> None:
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.words = int.from_bytes(ident[DIGEST:])
        self.first = self.digest = None
        self.members = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []
        self.paths: list[int] = []


def _turns(tree: Node, edges: list[bytes]) -> list[_Turn]:
    """The nodes of the trie, parents first. Those on the way to one of the keys ``edges`` also have a digest."""
    root = _Turn(None, b"")
    root.paths, root.digest = list(range(len(edges))), hashlib.md5()
    found, waiting = [root], [(tree, root, b"")]
    while waiting:
        node, turn, begun = waiting.pop()
        path = begun + node.label
        whole = len(path) - len(path) % WIDTH
        for at in range(0, whole, WIDTH):
            ident = path[at:at + WIDTH]
            turn = _Turn(turn, ident)
            found.append(turn)
            if turn.parent.paths:
                place = turn.parent.depth * WIDTH
                turn.paths = [e for e in turn.parent.paths if edges[e].startswith(ident, place)]
                if turn.paths:
                    turn.digest = turn.parent.digest.copy()
                    turn.digest.update(ident)
        turn.ends += node.ends
        waiting += [(kid, turn, path[whole:]) for kid in node.children()]
    return found


def _add_up(turns: list[_Turn]) -> None:
    """Counts of every node from those below it. Shared nodes keep what their complete children add up to."""
    for turn in reversed(turns):
        turn.members += len(turn.ends)
        turn.first = min([*turn.ends, *([] if turn.first is None else [turn.first])])
        above = turn.parent
        if not turn.paths:
            turn.leaves = turn.leaves or 1
            turn.saved += (turn.members - 1) * turn.words
            above.children += 1
            above.leaves += turn.leaves
            above.saved += turn.saved
        if above:
            above.members += turn.members
            above.first = turn.first if above.first is None else min(above.first, turn.first)


def _ends_digest(ends: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ends))).encode()).hexdigest()


def _rows(turns: list[_Turn], task: str) -> Iterator[tuple]:
    """Complete nodes as they are returned, and one row for each path that a shared node is on."""
    for t in turns:
        above = t.parent
        if not t.paths:
            known = not above.paths
            yield (t.first, t.depth, above.first if known else None, t.members, t.children, t.leaves, t.saved, None,
                   _ends_digest(t.ends), None, None, None if known else above.digest.hexdigest(), None)
            continue
        for number, path in enumerate(t.paths):
            counts = (0, 0, 0, 0) if number else (t.members, t.children, t.leaves, t.saved)
            yield (t.first, t.depth, None, *counts, t.words, None, [] if number else t.ends, t.digest.hexdigest(),
                   above.digest.hexdigest() if above else None, f"{task}-{path}")


def _partial_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one partition's keys."""
    tree, low, high = Node(b""), None, None
    for batch in batches:
        for conv, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            insert(tree, key, conv)
            low, high = key if low is None else min(low, key), key if high is None else max(high, key)
    if low is None:
        return
    turns = _turns(tree, [low, high])
    _add_up(turns)
    # No other task has both of these keys with the same least conversation.
    task = hashlib.md5(b"%d %s %s" % (turns[0].first, low, high)).hexdigest()
    rows = []
    for row in _rows(turns, task):
        rows.append(row)
        if len(rows) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PART)], schema=_PART)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PART)], schema=_PART)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the conversations of each node, which come in order. No list of them is ever held."""
    now, digest, nodes, digests = None, None, [], []
    for batch in batches:
        for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != now:
                if digest:
                    nodes.append(now)
                    digests.append(digest.hexdigest())
                now, digest = node, hashlib.sha256(str(conv).encode())
            else:
                digest.update(b",%d" % conv)
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [*nodes, now], "ends_sha256": [*digests, digest.hexdigest()]})


def _shared_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that several tasks may know, added up: the returned columns and node."""
    nodes = stored(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("words").alias("words"), F.min("path").alias("counted_on"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "trie-shared")
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    own = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Every path leads through all ancestors of its nodes. Each node counts on one of its paths.
    value = own.select("node", "counted_on", (F.col("n_leaves") + (F.col("n_children") == 0).cast("int")).alias("leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    deeper = Window.partitionBy("path").orderBy(F.desc("depth"))
    once = lambda c: F.sum(F.when(F.col("path") == F.col("counted_on"), F.col(c)).otherwise(0)).over(deeper)
    totals = (parts.select("path", "depth", "node").join(value, "node")
              .select("node", once("leaves").alias("leaves"), once("saved").alias("saved"))
              .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = (parts.select("node", F.explode("ends").alias("conv_id")).repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(_digest_ends, "node string, ends_sha256 string"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left").join(above, "parent", "left")
            .select("node", *[F.coalesce(c, F.sha2(F.lit(""), 256)).alias(c) if c == "ends_sha256" else F.col(c)
                              for c in NODE_COLUMNS]))


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per node: a sequence of turns that some conversation begins with.

    ``conversations`` lists all of them (conv_id), ``turns`` what was said (conv_id,
    turn, role, text). A node's members are the conversations that begin with it. It
    goes by the smallest of them and its ``depth``, the number of its turns.
    ``n_leaves`` and ``saved_tokens`` cover the node and everything below it: nodes
    without children, and the words that need not be processed again because all
    members but one share them. ``ends_sha256`` digests the members that end here.
    """
    keys = stored(conversation_keys(conversations, turns), "trie-keys")
    size = keys.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    tasks = max(shuffle_partitions(keys.sparkSession), math.ceil(size / WIDTH / TURNS_PER_TASK))
    # Equal keys may lie on both sides of a boundary, so one that most conversations have is no burden.
    parts = stored(keys.repartitionByRange(tasks, "key", "conv_id").select("conv_id", "key")
                   .mapInArrow(_partial_tries, _PART_DDL), "trie-parts")
    shared = stored(_shared_nodes(parts.where("node is not null")), "trie-nodes")
    complete = parts.where("node is null")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    below_shared = complete.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("_above"))
    return (complete.where("parent is null").select(*NODE_COLUMNS)
            .unionByName(below_shared.select(*NODE_COLUMNS)).unionByName(shared.select(*NODE_COLUMNS)))
