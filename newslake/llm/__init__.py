"""Corpus preparation for language-model training: deduplication, filtering, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
whole tables. Nothing outside this package imports it.
"""
