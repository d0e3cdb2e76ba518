"""Operators that turn a raw text corpus into training data.

Every module holds one operator: a function from DataFrames to a DataFrame
that works on any id and text column, and a ``run_...`` job that applies it to
a folder of tables.
"""
