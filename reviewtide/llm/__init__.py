"""Web text preprocessing for language-model training: extraction, filtering, deduplication, tokenising and archiving.

This package uses the library's shared helpers, and nothing else in the library depends on it.
"""
