"""Operators for preparing language-model training text: filtering, deduplication, tokenizing, archives."""
