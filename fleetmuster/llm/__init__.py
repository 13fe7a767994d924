"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Every operator reads the full text, treats null text
as empty, and ignores any extra columns. Nothing else in the library depends on this package.
"""
