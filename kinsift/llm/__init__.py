"""Prepare text and embeddings for model training: filter, deduplicate, pseudonymise, tokenize.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns; vector operators take one with
``vec_id`` and ``embedding``. Nothing else in the library depends on this package.
"""
