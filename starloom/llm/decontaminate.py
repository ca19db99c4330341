"""Find benchmark passages in training text and remove them.

Benchmark items become windows of ``n`` consecutive normalised words; an item
with fewer words is one window. Their hashes form a set that travels with the
scan, and every window of every document is looked up in it. Hits are then
compared by their words, so equal hashes of different words don't count.

Words are runs of ASCII letters, digits and non-ASCII characters with A-Z
lower-cased. Null and empty texts have no words and no hits, and so do items.
All steps are built-in Spark functions over one row at a time.
"""

from __future__ import annotations

import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.llm.corpus import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for a passage while others are cut; no text has these private characters in a row.
_GAP = "\ue000\ue001\ue000"
#: Any other character, with A-Z not lower-cased yet.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
#: Most benchmark windows that one scan carries; a larger benchmark is scanned for in parts.
SET_SIZE = 50_000
_HITS = "array<struct<start:int,length:int>>"


def words_of(text: Column) -> Column:
    """The normalised words of a text; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """Distinct windows of each item: item_id, length, hash, window (its words)."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(n))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (items.select("item_id", "words", length.alias("length"), F.explode(starts).alias("start"))
            .select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .select("item_id", "length", F.xxhash64(_hashed(F.col("window"))).alias("hash"), "window").distinct())


def _found(length: int, windows: list[Row]) -> Column:
    """(start, length) of every run of ``length`` words that is one of ``windows``.

    Written as SQL text, which takes thousands of set members at once; words hold
    no quotes or backslashes.
    """
    hashes = ",".join(f"'{w.hash}'" if w.hash == -(1 << 63) else f"{w.hash}L" for w in windows)
    lines = ",".join(f"'{' '.join(w.window)}'" for w in windows)
    return F.expr(f"""
        transform(
            filter(if(size(_hashes) >= {length}, sequence(1, size(_hashes) - {length - 1}), array()),
                   i -> xxhash64(slice(_hashes, i, {length})) in ({hashes})
                        and array_join(slice(words, i, {length}), ' ') in ({lines})),
            i -> struct(i as start, {length} as length))""")


def scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``docs`` with ``words`` and ``hits``, the runs of words that are benchmark windows.

    A hit holds ``start`` (from 1) and ``length``. The windows travel with the
    plan as sets of ``SET_SIZE`` at most; a larger benchmark is cut by hash, and
    the hits of one part are stored before the next is looked for.
    """
    known = windows.select("length", "hash", "window").distinct()
    parts = max(1, -(-known.count() // SET_SIZE))
    scanned = docs.withColumn("hits", F.array().cast(_HITS))
    for part in range(parts):
        by_length = defaultdict(list)
        for w in known.where(F.pmod("hash", F.lit(parts)) == part).collect():
            by_length[w.length].append(w)
        scanned = (scanned.withColumn("words", words_of(F.col("text"))).withColumn("_hashes", _hashed(F.col("words")))
                   .withColumn("hits", F.concat("hits", *[_found(n, w) for n, w in sorted(by_length.items())]))
                   .drop("_hashes"))
        if part + 1 < parts:
            scanned = stored(scanned.drop("words"), "benchmark-hits")
    return scanned


def _hit_places(hits: Column) -> Column:
    """Numbers of all words inside any hit, ascending."""
    inside = F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    return F.array_sort(F.array_distinct(F.flatten(inside)))


def contamination_report(docs: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items they come from.

    ``items_sha256`` digests the item ids, sorted as text and joined by commas.
    An id that stands on several items counts once, an item without id not at all.
    """
    windows = benchmark_windows(benchmark, n)
    scanned = scan(docs.select("doc_id", "text"), windows)
    found = F.transform("hits", lambda h: F.slice("words", h["start"], h["length"]))
    # The number tells rows apart that share an id; stored, it can't change on a retry.
    rows = stored(scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                 F.size("words").cast("bigint").alias("n_words"),
                                 F.size(_hit_places(F.col("hits"))).cast("bigint").alias("n_hit"),
                                 F.array_distinct(found).alias("found")), "contamination")
    items = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    named = (rows.where("n_hit > 0").select("row", "doc_id", "n_words", "n_hit", F.explode("found").alias("window"))
             .join(items, "window").groupBy("row", "doc_id", "n_words", "n_hit")
             .agg(F.array_distinct(F.flatten(F.collect_list("items"))).cast("array<string>").alias("items")))
    clean = rows.where("n_hit = 0").select("row", "doc_id", "n_words", "n_hit",
                                           F.array().cast("array<string>").alias("items"))
    return named.unionByName(clean).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    held = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    # A filter on the hits alone would move below them and hash every word anew for every window;
    # one that also reads a row number has to wait until both are there.
    scanned = scan(held, benchmark_windows(benchmark, n)).withColumn("_row", F.monotonically_increasing_id())
    return scanned.where((F.size("hits") == 0) & (F.col("_row") >= 0)).select("doc.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """All documents, with every word inside a benchmark window cut from the text.

    A space takes the place of each passage. Its words stay wherever they don't
    stand together.
    """
    held = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    scanned = scan(held, benchmark_windows(benchmark, n)).withColumn("places", _hit_places(F.col("hits")))
    at = F.sequence(F.lit(0), F.size("places") - 1)
    edge = lambda step: F.filter(at, lambda i: ~F.get("places", i + step).eqNullSafe(F.get("places", i) + step))
    runs = F.arrays_zip(F.transform(edge(-1), lambda i: F.get("places", i)).alias("first"),
                        F.transform(edge(1), lambda i: F.get("places", i)).alias("last"))
    # A run of hit words as it stands in the source, in any case and with any separators. What takes its
    # place counts as a word until all are cut, so no words meet that were apart.
    words = F.transform("words", lambda w: F.concat(F.lit("(?i:"), w, F.lit(")")))
    pattern = lambda r: F.concat(F.lit(rf"(?<!{_WORD})"), F.array_join(
        F.slice(words, r["first"], r["last"] - r["first"] + 1), SEPARATORS), F.lit(rf"(?!{_WORD})"))
    cut = F.replace(F.reduce(runs, F.col("text"), lambda text, r: F.regexp_replace(text, pattern(r), F.lit(_GAP))),
                    F.lit(_GAP), F.lit(" "))
    text = F.when(F.size("hits") > 0, cut).otherwise(F.col("text"))
    return scanned.select("doc", text.alias("cut")).select(
        *[F.col("cut").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
