"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame and the names of its key
and text columns) and the query that applies it to the corpus tables.
"""
