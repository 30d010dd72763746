"""Corpus preparation for language models: cleaning, deduplication, scoring, formatting, packing."""
