from __future__ import annotations

import pytest

from starloom.llm.corpus import corpus_table


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    """Reads a table of a small generated corpus."""
    return lambda name, scale="sf0.001": corpus_table(spark, f"{data_root}/{scale}", name)


@pytest.fixture(scope="session")
def documents_of(spark):
    """Builds a documents table; columns that clash with internal names ride along."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, words int, hits int, size int"

    def build(*texts, source=None, ids=None):
        sources = source if isinstance(source, list) else [source] * len(texts)
        rows = [(i, t, None, s, None, 1, 2, 3) for i, t, s in zip(ids or range(len(texts)), texts, sources)]
        return spark.createDataFrame(rows, schema)

    return build
