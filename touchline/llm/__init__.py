"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator with a generic DataFrame interface. ``queries`` applies them to the corpus
tables. Nothing else in the library imports this package.
"""
