"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, operators preserve
all input rows and columns, and an output column overwrites an input column of the same name.
"""
