"""Shards that each hold the corpus's mixture of sources, and differ by one row at most.

The rows of every source are shuffled by a seeded hash and ranked. A row's
fractional rank (its place in the shuffled source, from 0 to 1) spreads each
source evenly over the whole corpus once all rows are sorted by it; equal cuts
of that order are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import stored
from starloom.operators.keys import surrogate_key


def assign_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Both rankings range-partition and sort the rows, so a source with a third of
    them spans many tasks. Pass narrow rows: every column takes part in the
    shuffles. Null is a source like any other, and exact copies of a row are
    interchangeable. An empty input gives an empty result.
    """
    names = rows.columns
    mixed = rows.withColumn("_mix", F.xxhash64(F.lit(seed), *[F.col(c) for c in names]))
    ranked = surrogate_key(mixed, [source, "_mix"], "_rank")
    sources = ranked.groupBy(F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_rank").alias("_first"))
    spread = (ranked.join(sources, F.col(source).eqNullSafe(F.col("_source")))
              .withColumn("_place", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_rows"))
              .select("_place", "_mix", *names))
    placed = surrogate_key(spread, ["_place", "_mix"], "_position")
    total, at = max(ranked.count(), 1), F.col("_position") - 1
    cut = placed.withColumn("shard", F.expr(f"(_position - 1) * {shards}L div {total}L"))
    # The first row of shard k stands at the smallest position p with p * shards >= k * total.
    begins = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return cut.select(*names, F.col("shard").cast("int").alias("shard"), (at - begins).alias("slot"))


def shard_documents(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Whole documents with their ``shard`` and ``slot``, in place of columns of these names that they had.

    Only row numbers and sources are ranked; the texts are stored once, numbered,
    and move once, when they are joined to their places.
    """
    whole = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")])
    numbered = stored(docs.select(whole.alias("doc"), F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    placed = assign_shards(numbered.select("_row", F.col("doc.source").alias("_from")), shards, "_from", seed)
    return numbered.join(placed.drop("_from"), "_row").select("doc.*", "shard", "slot")
