"""Preparing text corpora for language-model training: deduplication, cleaning,
decontamination, language identification, sharding, tokenizing and packing.

Every module takes a DataFrame of documents (``doc_id``, ``text`` and any other columns)
and returns a DataFrame. Nothing else in the library imports this subpackage.
"""
