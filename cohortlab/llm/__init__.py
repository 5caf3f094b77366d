"""Preparation of language-model training data: cleaning, deduplication, scoring, search and packing."""
