"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns. They read only the columns they name,
so extra columns never cause name collisions. Null text is treated as an empty string, and empty
input produces empty output. Nothing outside this package depends on it.
"""
