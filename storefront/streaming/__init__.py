"""Structured Streaming jobs over arriving storefront rows."""
