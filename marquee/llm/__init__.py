"""Preparation of language-model training text: deduplication, filters, mixing and packing."""
