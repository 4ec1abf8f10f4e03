"""Operators that prepare a text corpus for training language models.

They take DataFrames with fixed column names, usually ``doc_id`` and ``text``. All other columns are
ignored or passed through, regardless of name. Nothing else in the library depends on this package.
"""
