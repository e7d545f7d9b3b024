"""Prepare a text corpus for training: filtering, deduplication, search, tokenization, mixing and sharding.

A documents table has the columns `doc_id`, `text`, `lang`, `source` and `n_chars`, all nullable. Each operator
reads only the columns it needs.
"""
