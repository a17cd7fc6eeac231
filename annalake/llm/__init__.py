"""Corpus preparation for language-model training: filtering, deduplication, tokenization, packing and sharding.

Document operators read the `doc_id` and `text` columns. Operators that add columns preserve all input columns,
overwriting one only if it has the same name as a documented output column.
"""
