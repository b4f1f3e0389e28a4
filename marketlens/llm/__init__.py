"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface (DataFrames and column
names in, a DataFrame out) and a named job that applies it to the whole
``documents`` or ``pages`` table of a data folder.
"""
