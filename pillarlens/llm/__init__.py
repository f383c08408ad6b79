"""Operators that prepare text corpora for language-model training: filters, deduplication, token counts and packing."""
