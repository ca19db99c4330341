"""Near-duplicate documents found with a forest of sorted MinHash signatures.

Every set of word shingles has one short signature per tree. A tree puts all sets
in the order of its signatures, where alike sets tend to stand side by side: the
longer the beginning that two signatures share, the more likely the sets are
alike. Each set is looked up by the neighbours with which it shares the longest
beginning, so the depth of the search adapts to how crowded its region is, and the
number of candidates grows with the number of sets only.

Near copies of one text vary it in different places and may be less alike among
themselves. So each set is also compared with the one that shares most
beginnings with all others in its regions. All candidates are confirmed on their
full sets.

What these comparisons link is one component. Where sets share half a signature
and still belong to different components, they are compared with each other, so a
crowded region hides no pair.

Null and empty texts have no shingles and are alike to nothing. Texts with equal
sets are alike. Two sets 80 % alike share half a signature in none of 32 trees
once in twenty million times; only such a pair can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.corpus import add_per_text, only_last_table_stays, stored
from starloom.llm.ngram_join import (SKETCH, SKETCH_SCHEMA, Likeness, central_pairs, labelled, linked, meeting_pairs,
                                     possible_pairs, set_digests, set_sketches, with_least_id)
from starloom.llm.shingles import mix, shingle_sets

#: Trees, and values of 16 bits in each signature.
TREES, DEPTH = 32, 8
#: Trees whose regions choose the central sets, and how many values the sets of a region share.
_REGION_TREES, _REGION_DEPTH = 8, 2
_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
#: Shingles hashed at a time.
_CACHED = 1 << 14
_ROW = ("tree", "high", "low", "node")
_PAIR = ("a", "b", "fragment")


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each set; a row per set. Empty sets have the largest value."""
    found = np.full((len(sets), len(_SEEDS)), np.iinfo(np.uint64).max, np.uint64)
    filled = np.flatnonzero([len(s) for s in sets])
    ends = np.cumsum([len(sets[i]) for i in filled])
    # Some sets at a time, so that their values stay in the processor's cache.
    for rows in np.split(filled, np.flatnonzero(np.diff(ends // _CACHED)) + 1) if len(filled) else ():
        grams = np.concatenate([sets[i] for i in rows])
        starts = np.cumsum([0, *[len(sets[i]) for i in rows[:-1]]])
        values = np.empty_like(grams)
        for i, seed in enumerate(_SEEDS):
            np.multiply(np.bitwise_xor(grams, seed >> np.uint64(7), out=values), seed, out=values)
            found[rows, i] = np.minimum.reduceat(values, starts)
    return found


def _measured(docs: DataFrame, words: int) -> DataFrame:
    """Per document its number, set size, two digests and sketches of the set, a signature per tree and regions."""
    def measure(texts: list[str]) -> dict[str, list]:
        sets = list(shingle_sets(texts, words))
        values = mix(signatures(sets)).reshape(len(sets), TREES, DEPTH)
        short = (values & np.uint64(0xFFFF)).reshape(len(sets), TREES, 2, DEPTH // 2)
        halves = np.bitwise_or.reduce(short << np.array([48, 32, 16, 0], np.uint64), axis=3).view(np.int64)
        begins = values[:, :_REGION_TREES, :_REGION_DEPTH]
        regions = mix(begins[:, :, 0] + np.arange(_REGION_TREES, dtype=np.uint64)) + begins[:, :, 1]
        return {"n": [len(s) for s in sets], **set_digests(sets), **set_sketches(sets),
                "high": list(halves[:, :, 0]), "low": list(halves[:, :, 1]), "regions": list(regions.view(np.int64))}

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"), "text")
    schema = (f"n bigint, d0 bigint, d1 bigint, {SKETCH_SCHEMA}, "
              "high array<bigint>, low array<bigint>, regions array<bigint>")
    return stored(add_per_text(numbered, ["doc_id", "row", "text_hash"], schema, measure), "forest-sets")


def _batch(names: tuple[str, ...], columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """Rows of numbers, null in the columns that aren't given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[n]) if n in columns else pa.nulls(size, pa.int64())
                                       for n in names], names=names)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair sorted rows that stand side by side: a, b and, if half their signature is the same, its number.

    The first and the last row of the partition follow as they are, since their other
    neighbours are elsewhere.
    """
    names, last = (*_PAIR, *_ROW), None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy() for c in batch.columns])
        if last is None:
            yield _batch(names, {n: rows[:1, i] for i, n in enumerate(_ROW)})
        else:
            rows = np.vstack([last, rows])
        # Sets alike have most values in common, others hardly more than those that made them neighbours.
        common = ((rows[:-1, 1:3] ^ rows[1:, 1:3]).view(np.uint16) == 0).sum(axis=1)
        near = np.flatnonzero((rows[:-1, 0] == rows[1:, 0]) & (common >= DEPTH // 2))
        x, y = rows[near], rows[near + 1]
        half = mix(x[:, 1].view(np.uint64) + _SEEDS[x[:, 0]]).view(np.int64)
        yield _batch(names, {"a": x[:, 3], "b": y[:, 3], "fragment": pa.array(half, mask=x[:, 1] != y[:, 1])})
        last = rows[-1:]
    if last is not None:
        yield _batch(names, {n: last[:, i] for i, n in enumerate(_ROW)})


def neighbour_pairs(sets: DataFrame) -> DataFrame:
    """Sets that stand side by side in some tree and share half of its values: a, b, fragment.

    ``fragment`` numbers the first half of their signature if it is the same, and is
    null otherwise. All sets with the same half stand in a row, so these pairs name each of them.
    """
    order = list(_ROW)
    trees = sets.select(F.posexplode(F.arrays_zip("high", "low")).alias("tree", "s"), "node")
    rows = trees.select(F.col("tree").cast("bigint").alias("tree"), "s.high", "s.low", "node")
    schema = ", ".join(f"{c} bigint" for c in (*_PAIR, *_ROW))
    paired = lambda sorted_rows: sorted_rows.mapInArrow(_neighbours, schema)
    found = stored(paired(rows.repartitionByRange(*order).sortWithinPartitions(*order)), "forest-neighbours")
    # Two rows for each partition, which meet their neighbours from the partitions beside it.
    edges = found.where("tree is not null").select(*order).coalesce(1).sortWithinPartitions(*order)
    return found.unionByName(paired(edges)).where("a <> b").select(*_PAIR)


def _pairs_apart(near: DataFrame, nodes: DataFrame, roots: DataFrame, like: Likeness) -> DataFrame:
    """Sets of different components that share half a signature and may be alike: a, b, n_a, n_b, once each."""
    halves = near.where("fragment is not null")
    placed = halves.select("fragment", F.col("a").alias("node")).union(halves.select("fragment", "b")).distinct()
    rooted = stored(placed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "forest-halves")
    mixed = (rooted.groupBy("fragment").agg(F.min("root").alias("least"), F.max("root").alias("most"))
             .where("least <> most").select("fragment"))
    return meeting_pairs(rooted.join(mixed, "fragment"), nodes, like, "x.root <> y.root")


def near_duplicates(docs: DataFrame, like: Likeness) -> DataFrame:
    """One row per document: doc_id, n_shingles, the smallest doc_id reachable over pairs alike, and whether it is kept.

    One document of each group is kept, the one with the smallest id. Repeated rows
    each have their own result.
    """
    with only_last_table_stays(docs.sparkSession):
        rows = _measured(docs, like.words)
        one = F.min(F.struct("row", "doc_id", "text_hash", "n", "high", "low", "regions", *SKETCH, "wide")).alias("one")
        nodes = stored(rows.where("n > 0").groupBy("d0", "d1").agg(one)
                       .select("d0", "d1", F.col("one.row").alias("node"), "one.*").drop("row"), "forest-nodes")
        regions = nodes.select("node", F.explode("regions").alias("fragment"))
        crowded = regions.groupBy("fragment").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
        central = central_pairs(stored(regions.join(crowded, "fragment"), "forest-regions"))
        near = neighbour_pairs(nodes)
        links = linked(possible_pairs(near.select("a", "b").unionByName(central), nodes, like), docs, nodes, like)
        roots = connected_components(links)
        more = linked(_pairs_apart(near, nodes, roots, like), docs, nodes, like)
        if not more.isEmpty():
            roots = connected_components(links.unionByName(more))
        found = stored(labelled(rows, nodes, roots), "near-duplicates")
    return with_least_id(found).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
