"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators select only the
columns they need, so extra columns cannot cause name collisions. Null text is treated as empty. Each
id maps to one text, but duplicate rows are allowed. Nothing else in the library depends on this package.
"""
