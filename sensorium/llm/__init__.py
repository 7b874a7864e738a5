"""Preparing text for language-model training: extraction, filtering, deduplication, mixing and packing."""
