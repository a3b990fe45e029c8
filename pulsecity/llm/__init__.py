"""Preparing text for language-model training: language, quality, repeats, leaks, shards, packing.

Every operator takes a DataFrame of documents and the names of the columns it needs, so other
columns, whatever they are called, never matter.  ``row_key`` joins results back to rows.
"""
