"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the tables of
a corpus folder (``documents``, ``labels``, ``pages``, ``benchmark``).
Nothing outside this package imports it.
"""
