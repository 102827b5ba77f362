"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over DataFrames, and a
``*_job(spark, root)`` function that applies it to a table of a data folder.
Nothing outside this subpackage imports it.
"""
