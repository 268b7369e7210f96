"""Preparing text corpora as training data: tokenizing, filtering, deduplicating and packing.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Nothing else in the library
depends on this subpackage.
"""
