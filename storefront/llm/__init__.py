"""Operators for preparing language-model training text: duplicates, tokens, scores and filters."""
