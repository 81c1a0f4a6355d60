"""Operators that prepare text corpora and chat logs for training language models.

Each module holds one operator with a general interface over DataFrames; the
functions taking ``(spark, root)`` apply it to the tables below ``root`` with
production settings. Nothing else in the library depends on this package.
"""
