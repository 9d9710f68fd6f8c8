"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns) or of embeddings; ``jobs`` applies them to a folder of
tables. Nothing else in the library imports this sub-package.
"""
