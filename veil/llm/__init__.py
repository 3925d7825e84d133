"""Operators for preparing language-model training data: filtering, deduplication, tokenizing, packing, search."""
