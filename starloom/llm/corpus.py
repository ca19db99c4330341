"""Shared access to the corpus: tables, row-wise Arrow passes and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import scratch_dir
from starloom.sources.raw import read_table

#: Texts that a pass takes at a time, so that what it finds in them never piles up.
_ROWS = 1000
#: Lower-cases A-Z and nothing else, for bytes.translate on UTF-8 text.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Folders of the tables stored in the innermost block of ``only_last_table_stays``, if there is one.
_STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)

_ARROW = {"boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(),
          "double": pa.float64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64()),
          "array<array<bigint>>": pa.list_(pa.list_(pa.int64()))}


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return read_table(spark, source_dir, name)


def add_per_text(docs: DataFrame, keep: Sequence[str], schema: str,
                 measure: Callable[[list[str]], dict[str, list]]) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, then what ``measure`` finds in each text.

    ``measure`` takes some texts at a time (null becomes the empty text)
    and returns a column of values for each name in ``schema``. Rows never leave
    their partition, so the pass needs no shuffle and holds one batch at a time.
    """
    found = T.StructType.fromDDL(schema)
    out = T.StructType([*docs.select(*keep).schema, *found])
    types = {f.name: _ARROW[f.dataType.simpleString()] for f in found}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            texts = ["" if t is None else t for t in batch.column(batch.num_columns - 1).to_pylist()]
            values = measure(texts)
            columns = [*batch.columns[:-1], *(pa.array(values[n], t) for n, t in types.items())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *types])

    return docs.select(*[F.col(c) for c in keep], F.col("text").alias("_text")).mapInArrow(run, out)


def one_label_each(labels: DataFrame) -> DataFrame:
    """doc_id and quality of every labelled document; an id labelled both ways counts as bad."""
    return labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int,
                    where=None) -> DataFrame:
    """At most ``max_rows`` documents with a quality label: doc_id, text, quality.

    The rows are those whose hashed ids come first, so the same tables always
    give the same sample. ``where`` restricts the labels before the sample is taken.
    """
    known = labels if where is None else labels.where(where)
    chosen = one_label_each(known).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_rows))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps read files that every executor can reach, so a lost executor
    costs a re-read and never a different result.
    """
    path = scratch_dir(df.sparkSession, purpose)
    if _STORED.get() is not None:
        _STORED.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_table_stays(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside the block, but for the last one.

    After an error that one goes too. Other threads' tables are never touched.
    """
    outer, own, kept = _STORED.get(), [], 0
    _STORED.set(own)
    try:
        yield
        kept = 1
    finally:
        _STORED.set(outer)
        for path in own[:len(own) - kept]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        if outer is not None:
            outer += own[len(own) - kept:]


def keep_where(docs: DataFrame, keep: Callable[[list[str]], list[bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text ``keep`` accepts; null counts as empty."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(keep(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
