"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: quality scoring,
near-duplicate detection, benchmark decontamination, personal data, tokenizing,
secrets, repeated passages, toxicity, full-text search and n-gram scoring.
``queries`` applies each of them to a folder of tables.
"""
