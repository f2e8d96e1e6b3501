"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator as functions from DataFrame to DataFrame and,
below it, the ready query over a folder of tables. Nothing outside this
subpackage imports it.
"""
