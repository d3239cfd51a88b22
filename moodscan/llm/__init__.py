"""Preparation of language-model training data: filters, deduplication, mixing, packing and token files."""
