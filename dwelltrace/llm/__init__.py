"""Operators that prepare a text corpus for training language models.

Documents have an integer `doc_id` and a `text`. Nothing else in the library imports this package.
"""
