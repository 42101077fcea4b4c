"""Prepare text corpora for language model training: filter, deduplicate, mix, shard and tokenize.

Nothing else in tastemill imports this package.
"""
