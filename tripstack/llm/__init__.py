"""Operators that turn raw text tables into training data for language models.

Each module holds one operator and, at its end, the named job that applies it to a whole table. Jobs
take ``(spark, tables_dir)`` and read ``documents``, ``benchmark``, ``labels`` or ``conversations``.
"""
