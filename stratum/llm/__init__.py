"""Preparing text corpora for language-model training: filters, joins, tokens and shards."""
