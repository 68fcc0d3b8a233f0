"""Corpus preparation for language-model training: tokenising, deduplication, filtering, scoring, sharding."""
