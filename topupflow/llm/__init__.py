"""Corpus preprocessing for LLM training: filtering, deduplication, privacy, tokenization and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Additional columns pass through,
but an input column with the same name as an output column is overwritten.
"""
