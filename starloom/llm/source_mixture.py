"""Mix sources to target weights, and deal the mix to shards by a splitting tree.

Every source is cut into ``BLOCKS`` blocks by a seeded hash of its rows, which
puts the rows in random order. A source's target number of words gives whole
copies of it plus a rest, and the rest is drawn from the first blocks of that
order up to an exact cut. The numbers of blocks to place are then split between
the two halves of the shards by a multivariate hypergeometric draw, and again
within each half, down to single shards: each shard gets an exact quota of
blocks from every source, as if drawn without replacement from all of them.

Whether a row is taken follows from its own hash and a plan with one row per
source, so no row number is needed, reruns agree, and exact copies of a row
share their fate. The plan (sources x blocks numbers) is made on the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored

BLOCKS = 256
_FINE = 1 << 40  # places within the random order of a source
_BLOCK = _FINE // BLOCKS


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Split ``total`` by weight; nobody gets more than ``most`` times its size.

    What goes beyond a limit is shared again by weight among the others, until
    no one is above. If all limits together are below ``total``, all are reached.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: rows are shards, columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    draws = int(quotas.sum()) * left // shards
    taken = rng.multivariate_hypergeometric(quotas, draws, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


@dataclass(frozen=True)
class SourcePlan:
    """How much of one source the mix takes."""

    source: str | None
    source_size: int
    target: float
    copies: int  # whole copies of the source
    cut: int  # rows before this place in the random order are taken once more
    shards: list[int]  # of every placed block: first the whole copies, then the rest


def random_place(docs: DataFrame, seed: int) -> Column:
    """A row's place in the random order of its source."""
    return F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(_FINE))


def count_words(text: Column) -> Column:
    """Number of runs between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _cuts(rows: DataFrame, rests: dict[str | None, float]) -> dict[str | None, int]:
    """For each source the place before which its rows hold nearest to the rest's words.

    Blocks are summed first; only the block in which a source's rest runs out is
    then summed row by row.
    """
    session = rows.sparkSession
    wanted = session.createDataFrame(list(rests.items()), "_source string, rest double")
    joined = lambda df: df.join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("_source")))
    block = F.floor(F.col("place") / _BLOCK)
    blocks = rows.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words")
    last = (joined(blocks.withColumn("before", before))
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
            .select(F.col("_source").alias("s"), F.col("block").alias("b"), (F.col("rest") - F.col("before")).alias("r")))
    inside = rows.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("s")) & (block == F.col("b")))
    places = inside.groupBy("s", "b", "r", "place").agg(F.sum("size").alias("words"))
    passed = F.sum("words").over(Window.partitionBy("s").orderBy("place"))
    # A row counts as inside when at least half of it fits.
    kept = places.withColumn("passed", passed).where(F.col("passed") - F.col("words") / 2 <= F.col("r"))
    found = last.join(kept.groupBy(F.col("s").alias("k")).agg(F.max("place").alias("place")),
                      F.col("s").eqNullSafe(F.col("k")), "left")
    return {r.s: r.b * _BLOCK if r.place is None else r.place + 1 for r in found.collect()}


def plan_mixture(rows: DataFrame, weights: Sequence[float], share: float, shards: int,
                 seed: int = 23) -> list[SourcePlan]:
    """The plan of every source, from rows of (source, size, place).

    Sources in code-point order, null last, take the weights in turn; together
    they get ``share`` times all words, and none more than twice its own.
    """
    sizes = {r.source: r.words for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))],
                        share * sum(sizes.values()))
    copies = [math.floor(t / sizes[s] + 1e-9) if sizes[s] else 0 for s, t in zip(names, targets)]
    rests = {s: max(0.0, t - c * sizes[s]) for s, t, c in zip(names, targets, copies)}
    cuts = defaultdict(int, _cuts(rows, {s: r for s, r in rests.items() if r > 0.5}) if any(rests.values()) else {})
    rng = np.random.default_rng(seed)
    quotas = np.array([c * BLOCKS + -(-cuts[s] // _BLOCK) for s, c in zip(names, copies)], np.int64)
    dealt = split_quotas(quotas, shards, rng) if len(names) else np.zeros((shards, 0), np.int64)
    return [SourcePlan(s, sizes[s], t, c, cuts[s],
                       rng.permutation(np.repeat(np.arange(shards), dealt[:, i])).tolist())
            for i, (s, t, c) in enumerate(zip(names, targets, copies))]


_PLAN = "_source string, source_size bigint, target double, whole int, cut bigint, block_shards array<int>"


def _with_plan(rows: DataFrame, plan: list[SourcePlan]) -> DataFrame:
    """Rows with their source's plan and ``shards``: the shard of every copy that the mix takes."""
    table = rows.sparkSession.createDataFrame(
        [(p.source, p.source_size, p.target, p.copies, p.cut, p.shards) for p in plan], _PLAN)
    block = F.floor(F.col("place") / _BLOCK).cast("int")
    copies = F.col("whole") + (F.col("place") < F.col("cut")).cast("int")
    shards = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1),
                                            lambda c: F.get("block_shards", c * BLOCKS + block)))
    # One row per source, made here from the plan.
    return (rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("shards", F.coalesce(shards, F.array().cast("array<int>"))))


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                              random_place(docs, seed).alias("place")), "mixture-rows")


def mixture_report(docs: DataFrame, weights: Sequence[float], share: float, shards: int,
                   seed: int = 23) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words taken from it."""
    rows = _measured(docs, seed)
    planned = _with_plan(rows, plan_mixture(rows, weights, share, shards, seed))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.size("shards")).alias("taken"), "source",
                          F.array_join(F.col("shards").cast("array<string>"), ",").alias("shards"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float, shards: int,
                  seed: int = 23) -> DataFrame:
    """The mix itself: documents as often as it takes them, shard by shard, shuffled within each."""
    plan = plan_mixture(_measured(docs, seed), weights, share, shards, seed)
    # The plan joins on its own names, so clashing columns of the documents stay apart.
    held = docs.select(F.struct(*docs.columns).alias("doc"), "source", random_place(docs, seed).alias("place"))
    copies = _with_plan(held, plan).select("doc", "place", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "shard", "place", "copy")
    return (copies.repartition("shard").sortWithinPartitions("shard", order).select("doc.*"))
