"""Documents whose word n-gram sets are alike, joined by vertical partitioning.

The n-gram hashes of the whole corpus have one order, and cuts at fixed places
split every set into fragments. Two sets above the wanted Jaccard similarity
differ in few n-grams, fewer than there are fragments, so at least one fragment
is the same in both: equal fragments find all candidates. Tiny sets may have too
few fragments for that, and are also found by single n-grams. For each candidate
pair the overlap is then counted fragment by fragment and summed.

How many sets hold a fragment decides how it is used. A set with more fragments
of its own than sets alike may differ in is like no other and drops out. The
others are looked up by their rarest fragments only, as many as it takes to meet
every set alike. So a passage that many documents share makes no candidates.

Large groups of near copies are not expanded into all pairs. Each set is first
compared with one central set; only sets that this leaves in different
components are compared with each other. A parity sketch of each set bounds how
alike two sets can be and rejects most pairs inside the join.

Two documents without words are never alike. Documents with equal sets are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.corpus import add_per_text, only_last_table_stays, stored
from starloom.llm.shingles import mix, shingle_sets

#: Sizes are banded by this factor, and sets of one band are cut at the same places.
_BAND = 1.5
SKETCH = tuple(f"s{i}" for i in range(12))  # 64 parity bits each
#: Sets larger than this also have a sketch of so many parity bits, since theirs fills up.
_LARGE, _WIDE_BITS = 800, 4096
#: Bits that number the groups of fragments of one set.
_GROUP_BITS = 4
#: Fragments in which the overlap of a candidate pair is counted.
_COUNTED = 16
_CUTS = np.arange(1, _COUNTED, dtype=np.uint64) << np.uint64(60)
#: Most rows of the table of marks, with 64 marks each.
_MARK_ROWS = 1 << 18


def _keys(sums: np.ndarray, place: np.ndarray, band: int) -> np.ndarray:
    """Hashes of fragments, from the sums of their n-grams, their places and the band that was cut."""
    return mix(sums + place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))


@dataclass(frozen=True)
class Likeness:
    """N-grams of ``words`` words, and the percentage of the union that two sets must share."""

    words: int
    percent: int

    def groups(self, grams: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """A set's fragments in groups, each with how many of them a set alike has to be looked up by.

        Two sets alike have a fragment in common within some group. Whatever order
        all fragments are put in, one is among the first so many of either set.
        """
        found = []
        size, apart = len(grams), 100 - self.percent
        for band in range(self._band(size), self._band(size * 100 / self.percent) + 1) if size else ():
            top = math.ceil(_BAND ** (band + 1))
            most = 2 * top * apart // (100 + self.percent)
            count = most + 2 + most // 4
            place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(place, prepend=np.uint64(count)))
            sums = np.add.reduceat(mix(grams), first)
            # No set alike in this band differs in more n-grams than this, nor in more fragments.
            differ = (size + min(top, size * 100 // self.percent)) * apart // (100 + self.percent)
            found.append((differ + 1, _keys(sums, place[first], band)))
            if len(first) <= differ:
                # All fragments might differ. Then the first n-grams, as fragments of one, have one in common.
                single = _keys(mix(grams[:size * apart // 100 + 1]), np.array([count], np.uint64), band)
                found.append((len(single), single))
        return found

    def fragments(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of all fragments of a set; two sets alike have at least one in common."""
        return np.concatenate([np.zeros(0, np.uint64), *[keys for _, keys in self.groups(grams)]])

    @staticmethod
    def _band(size: float) -> int:
        return math.floor(math.log(size, _BAND) + 1e-9)

    def sizes_fit(self, x: Column, y: Column) -> Column:
        """Whether sets of these sizes can be alike."""
        return 100 * F.least(x, y) >= self.percent * F.greatest(x, y)

    def possible(self, a: str, b: str, sketch: Sequence[str]) -> Column:
        """Whether sizes and the given parts of the sketch allow the sets ``a`` and ``b`` to be alike.

        Every n-gram in only one of the sets flips one parity bit, so the bits that
        differ can't outnumber such n-grams.
        """
        differ = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in sketch), F.lit(0))
        x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
        return self.sizes_fit(x, y) & ((100 + self.percent) * differ <= (100 - self.percent) * (x + y))


def _sketch(grams: np.ndarray, size: int) -> np.ndarray:
    """Parity of the number of n-grams that fall on each of ``size`` bits."""
    bits = np.bincount((grams % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_digests(sets: list[np.ndarray]) -> dict[str, list[int]]:
    """Two numbers that tell sets apart: equal sets have them in common."""
    return {"d0": [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
            "d1": [int(np.bitwise_xor.reduce(s, initial=np.uint64(0)).astype(np.int64)) for s in sets]}


#: Columns of ``set_sketches``.
SKETCH_SCHEMA = "wide array<bigint>, " + ", ".join(f"{s} bigint" for s in SKETCH)


def set_sketches(sets: list[np.ndarray]) -> dict[str, list]:
    """Parity bits of each set, by which most pairs that aren't alike can be told."""
    found = np.array([_sketch(s, 64 * len(SKETCH)) for s in sets]).reshape(-1, len(SKETCH))
    return {"wide": [_sketch(s, _WIDE_BITS) if len(s) > _LARGE else [] for s in sets],
            **{name: found[:, i] for i, name in enumerate(SKETCH)}}


def _measured(docs: DataFrame, like: Likeness) -> DataFrame:
    """Per document its number, set size, two set digests, sketch and fragments."""
    def measure(texts: list[str]) -> dict[str, list]:
        sets = list(shingle_sets(texts, like.words))
        groups = [like.groups(s) for s in sets]
        return {"n": [len(s) for s in sets],
                **set_digests(sets), **set_sketches(sets),
                "spare": [[needed - len(keys) for needed, keys in g] for g in groups],
                "fragments": [[keys.view(np.int64) for _, keys in g] for g in groups]}

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                           F.xxhash64("text").alias("text_hash"), "text")
    schema = f"n bigint, d0 bigint, d1 bigint, {SKETCH_SCHEMA}, spare array<bigint>, fragments array<array<bigint>>"
    return stored(add_per_text(numbered, ["doc_id", "row", "text_hash"], schema, measure), "ngram-sets")


def likely_among(rows: DataFrame, wanted: DataFrame, key: Column) -> DataFrame:
    """All ``rows`` whose ``key``, a hash, is that of a row of ``wanted``, and few others.

    The wanted hashes leave marks in a table of bounded size that every task gets.
    So a join that follows moves few of the rows it has no use for, however wide they are.
    """
    place = F.pmod(key, F.lit(_MARK_ROWS))
    # The upper bits of the hash, which the place doesn't depend on.
    bit = F.shiftrightunsigned(key, 58).cast("int")
    marks = (wanted.select(place.alias("_place"), bit.alias("_bit"))
             .groupBy("_place").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks")))
    return (rows.join(F.broadcast(marks), (place == F.col("_place")) & (F.getbit("_marks", bit) == 1))
            .select(*rows.columns))


def _grams(docs: DataFrame, wanted: DataFrame, like: Likeness) -> DataFrame:
    """The sets of the ``wanted`` nodes (node, doc_id, text_hash), cut into fragments: node, part, grams."""
    def measure(texts: list[str]) -> dict[str, list]:
        return {"parts": [[part.view(np.int64) for part in np.split(s, np.searchsorted(s, _CUTS))]
                          for s in shingle_sets(texts, like.words)]}

    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    chosen = likely_among(held, wanted, F.xxhash64("doc_id", "text_hash")).select(
        F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "text").join(
        wanted, F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash")))
    found = add_per_text(chosen, ["node"], "parts array<array<bigint>>", measure)
    # Repeated rows of the corpus give a node the same set again.
    return stored(found.select("node", F.posexplode("parts").alias("part", "grams"))
                  .groupBy("node", "part").agg(F.first("grams").alias("grams")), "ngram-fragments")


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, like: Likeness) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b, n_a, n_b) that are alike, by their exact overlap."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(nodes.join(ends, "node", "left_semi").select("node", "doc_id", "text_hash"), "ngram-nodes")
    grams = _grams(docs, wanted, like)
    side = lambda name: grams.select(F.col("node").alias(name), "part", F.col("grams").alias(f"grams_{name}"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    shared = (pairs.join(side("a"), "a").join(side("b"), ["b", "part"])
              .select("a", "b", "n_a", "n_b", overlap.alias("partial"))
              .groupBy("a", "b", "n_a", "n_b").agg(F.sum("partial").alias("both")))
    union = F.col("n_a") + F.col("n_b") - F.col("both")
    return stored(shared.where(100 * F.col("both") >= like.percent * union).select("a", "b"), "ngram-links")


def _may_be_alike(a: str, b: str, like: Likeness) -> Column:
    """Whether sizes and sketches allow the sets ``a`` and ``b`` to be alike."""
    # Null, and so no objection, if only one of the two sets is large.
    flips = F.zip_with(f"{a}.wide", f"{b}.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(flips, F.lit(0), lambda total, bits: total + bits)
    fits = (100 + like.percent) * differ <= (100 - like.percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return like.possible(a, b, SKETCH) & F.coalesce(fits, F.lit(True))


def possible_pairs(pairs: DataFrame, nodes: DataFrame, like: Likeness) -> DataFrame:
    """Those of the ``pairs`` (a, b) that may be alike, once each and with their sizes."""
    looks = nodes.select("node", "n", *SKETCH, "wide")
    once = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = (once.join(looks.alias("x"), F.col("a") == F.col("x.node"))
             .join(looks.alias("y"), (F.col("b") == F.col("y.node")) & _may_be_alike("x", "y", like)))
    return stored(found.select("a", "b", F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")), "ngram-pairs")


def _shared_fragments(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The fragments to look sets up by: fragment, node, and how many sets hold the fragment.

    A set takes part in a group only while its fragments that no other set has are
    fewer than those it needs, and then with its rarest shared ones.
    """
    # Copies are few or narrow, so leaving them out moves no fragments.
    copies = stored(rows.where("n > 0").select("d0", "d1", "row").join(nodes.select("d0", "d1", "node"), ["d0", "d1"])
                    .where("row <> node").select(F.col("row").alias("node")), "ngram-copies")
    one_each = rows.where("n > 0").join(copies, F.col("row") == F.col("node"), "left_anti")
    # One number names a set and one of its groups, which keeps the largest shuffle narrow.
    own = lambda column: one_each.select("row", F.posexplode(column).alias("place", "value")).select(
        (F.shiftleft("row", _GROUP_BITS) + F.col("place")).alias("group"), "value")
    posted = own("fragments").select("group", F.explode("value").alias("fragment"))
    common = stored(posted.groupBy("fragment").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "ngram-common")
    held = posted.join(common, "fragment").groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("sets", "fragment"))).alias("held"))
    held = held.join(own("spare"), "group").withColumn("node", F.shiftright("group", _GROUP_BITS))
    rarest = F.slice("held", F.lit(1), F.greatest(F.lit(0), F.col("value") + F.size("held")).cast("int"))
    return stored(held.select("node", F.explode(rarest).alias("f")).select("f.fragment", "node", "f.sets"), "ngram-shared")


def central_pairs(shared: DataFrame) -> DataFrame:
    """For each set one other that shares most with all, as the text that near copies vary: a, b."""
    weight = shared.groupBy("node").agg(F.sum("sets").alias("weight"))
    best = F.max(F.struct("weight", -F.col("node"), "node")).alias("c")
    weighed = shared.join(weight, "node")
    hubs = weighed.groupBy("fragment").agg(best)
    chosen = shared.join(hubs, "fragment").groupBy("node").agg(F.max("c").alias("c"))
    return chosen.select(F.col("c.node").alias("a"), F.col("node").alias("b")).where("a <> b")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Each different set once, as the first of its rows."""
    one = F.min(F.struct("row", "doc_id", "text_hash", "n", *SKETCH, "wide")).alias("one")
    return stored(rows.where("n > 0").groupBy("d0", "d1").agg(one)
                  .select("d0", "d1", F.col("one.row").alias("node"), "one.*").drop("row"), "ngram-nodes")


def meeting_pairs(placed: DataFrame, nodes: DataFrame, like: Likeness, apart: str = "true") -> DataFrame:
    """Pairs of sets that have a fragment in common and may be alike: a, b, n_a, n_b, once each.

    ``apart`` is a further condition on the two rows x and y of ``placed``.
    """
    posted = stored(placed.join(nodes.select("node", "n", *SKETCH, "wide"), "node"), "ngram-open")
    pairs = posted.alias("x").join(posted.alias("y"), F.expr(f"x.fragment = y.fragment and x.node < y.node and {apart}")
                                   & _may_be_alike("x", "y", like))
    return stored(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.n").alias("n_a"),
                               F.col("y.n").alias("n_b")).distinct(), "ngram-pairs")


def similar_sets(docs: DataFrame, like: Likeness) -> tuple[DataFrame, DataFrame]:
    """Every pair alike: the documents with their sets (doc_id, text_hash, row, node), and links (a, b) between sets.

    Documents of one node have equal sets. A link joins two different nodes, a < b;
    their number grows with the square of a group of near copies.
    """
    rows = _measured(docs, like)
    nodes = _distinct_sets(rows)
    pairs = meeting_pairs(_shared_fragments(rows, nodes), nodes, like)
    members = rows.join(nodes.select("d0", "d1", "node"), ["d0", "d1"]).where(rows.n > 0)
    return members.select("doc_id", "text_hash", "row", "node"), linked(pairs, docs, nodes, like)


def similar_documents(docs: DataFrame, like: Likeness) -> DataFrame:
    """One row per document: doc_id, text_hash, row, n_shingles, component.

    ``component`` numbers the documents that reach each other over pairs alike:
    it is the smallest ``row`` among them. Rows are numbered as they were read.
    """
    rows = _measured(docs, like)
    nodes = _distinct_sets(rows)
    shared = _shared_fragments(rows, nodes)

    # First every set is compared with a central one.
    links = linked(possible_pairs(central_pairs(shared), nodes, like), docs, nodes, like)
    roots = connected_components(links)

    # Then with those that share a fragment and still belong to another component.
    placed = shared.select("fragment", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = (placed.groupBy("fragment").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("fragment"))
    more = linked(meeting_pairs(placed.join(split, "fragment", "left_semi"), nodes, like, "x.root <> y.root"), docs, nodes, like)
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))
    return labelled(rows, nodes, roots)


def labelled(rows: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """The component of every row, from the roots of the linked sets: doc_id, text_hash, row, n_shingles, component."""
    named = (nodes.select("d0", "d1", "node").join(roots, "node", "left")
             .select("d0", "d1", F.coalesce("root", "node").alias("component")))
    own = rows.select("doc_id", "text_hash", "row", F.col("n").alias("n_shingles"), "d0", "d1")
    alone = own.where("n_shingles = 0").withColumn("component", F.col("row"))
    return (own.where("n_shingles > 0").join(named, ["d0", "d1"]).unionByName(alone)
            .select("doc_id", "text_hash", "row", "n_shingles", "component"))


def with_least_id(found: DataFrame) -> DataFrame:
    """Documents with the smallest doc_id of their component: doc_id, n_shingles, component_id."""
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component").select("doc_id", "n_shingles", "component_id")


def similarity_report(docs: DataFrame, like: Likeness) -> DataFrame:
    """One row per document: doc_id, n_shingles, and the smallest doc_id reachable over pairs alike."""
    with only_last_table_stays(docs.sparkSession):
        found = stored(similar_documents(docs, like), "similar-documents")
    return with_least_id(found)


def drop_similar(docs: DataFrame, like: Likeness) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id.

    Of rows that repeat the kept document's id and text one stays. Documents
    without words all stay.
    """
    with only_last_table_stays(docs.sparkSession):
        found = stored(similar_documents(docs, like), "similar-documents").where("n_shingles > 0")
        kept = found.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
        # Only documents that go, or whose rows repeat, need looking up.
        keyed = found.join(kept, "component").groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
        changes = stored(keyed.agg(F.first(F.struct("doc_id", "text_hash") == F.col("kept")).alias("again"),
                                   F.count(F.lit(1)).alias("rows")).where("not again or rows > 1"), "similar-dropped")
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("_id"),
                       F.xxhash64("text").alias("_hash"))
    marked = held.join(changes, F.col("_id").eqNullSafe(F.col("d")) & (F.col("_hash") == F.col("h")), "left")
    result = marked.where("again is null").select("doc.*")
    if changes.where("again").isEmpty():
        return result
    return result.unionByName(marked.where("again").dropDuplicates(["_id", "_hash"]).select("doc.*"))
