"""Preparation of text corpora for language-model training: filtering, deduplication, tokens and packing.

Nothing outside this package imports it. ``jobs`` holds one function of (spark, folder) per result.
"""
