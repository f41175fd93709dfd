"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on whole DataFrames of documents. Nothing
outside this package imports it.
"""
