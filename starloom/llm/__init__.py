"""Operators that turn a crawled text corpus into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` has the
``(spark, source_dir)`` entry points over the ``documents``, ``labels`` and
``benchmark`` tables.
"""
