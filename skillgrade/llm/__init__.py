"""Operators that prepare a text corpus for training language models.

Each module defines one operator, which takes and returns DataFrames, and a query that applies it to a data
directory. Nothing else in the library depends on this package.
"""
