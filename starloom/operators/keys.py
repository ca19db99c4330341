"""Gap-free surrogate keys, assigned without sending every row to one task.

A global ``row_number()`` window moves the whole table into one partition.
``surrogate_key`` instead range-partitions the rows on the ordering columns,
sorts each partition, and stamps every row with its partition index and its
position inside the partition. That stamped table is checkpointed to the
session's checkpoint folder, so the stamps cannot change if a task is retried
or an executor is lost. A partially aggregated count per partition then gives
each partition its offset, and key = offset + position + 1. Only one row per
partition is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir, shuffle_partitions

_POS = "_starloom_pos"
_PART = "_starloom_part"
_ROWS = "_starloom_rows"
_OFFSET = "_starloom_offset"
# monotonically_increasing_id() keeps the partition index above bit 33.
_LOCAL_BITS = 33


def surrogate_key(df: DataFrame, order_by: Sequence[str], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Prepend ``name``: keys 1..N without gaps in ascending ``order_by`` order.

    NULLs sort first. Rows equal in ``order_by`` take consecutive keys, ordered
    by their remaining columns, so a rebuild over the same rows gives the same
    keys whatever the input partitioning; exact copies of a row are
    interchangeable. Hot values of ``order_by`` are no problem: the remaining
    columns take part in the range bounds, so one value can span partitions.
    """
    order_by = list(order_by)
    checkpoint_dir(df.sparkSession)
    ties = [c for c in df.columns if c not in order_by]
    sort_cols = [F.col(c).asc_nulls_first() for c in [*order_by, *ties]]
    n = partitions or shuffle_partitions(df.sparkSession)
    positioned = (df.repartitionByRange(n, *sort_cols)
                  .sortWithinPartitions(*sort_cols)
                  .withColumn(_POS, F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_ROWS))
    # One row per partition, so this running total is tiny.
    offsets = counts.select(
        _PART, (F.sum(_ROWS).over(Window.orderBy(_PART)) - F.col(_ROWS)).alias(_OFFSET))
    keyed = positioned.join(F.broadcast(offsets), part == F.col(_PART))
    return keyed.select((F.col(_OFFSET) + local + 1).cast("bigint").alias(name),
                        *[F.col(c) for c in df.columns])
