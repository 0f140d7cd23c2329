"""Operators that turn raw text and web pages into training data for language models.

Document tables have ``doc_id`` and ``text`` columns. Operators read only the columns they need,
so extra columns never cause name conflicts. Null text is treated as an empty string.
"""
