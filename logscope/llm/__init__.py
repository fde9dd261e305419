"""Preparing text corpora for language-model training: deduplication, filtering, formatting, encoding.

Every module holds one operator on DataFrames of documents; ``jobs`` applies
them to whole tables. Nothing else in the library depends on this subpackage.
"""
