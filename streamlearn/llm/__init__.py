"""Preparation of language-model training data: filtering, deduplication, mixing, scoring, packing and search."""
