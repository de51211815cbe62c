"""Preparing text corpora for language-model training: mixing, deduplication, filtering, archives."""
