"""Operators that turn a raw text corpus into training data for a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only the
columns they document, so other columns can have any name. A column added by an operator overwrites any
input column of the same name. Texts are never truncated, and invalid UTF-8 bytes are decoded as U+FFFD.
Empty input produces an empty DataFrame with the usual output schema.
"""
