"""Operators that prepare a text corpus for training language models.

The graph library doesn't depend on this package. Each module implements one operator and documents
how it handles nulls, empty strings and duplicate rows. ``jobs`` applies them to stored tables.
"""
