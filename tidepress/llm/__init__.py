"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Unless an operator says otherwise, documents
are rows with a `doc_id` and a `text`, and their other columns may have any names.
"""
