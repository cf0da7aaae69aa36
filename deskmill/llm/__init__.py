"""Operators that prepare a text corpus for training a language model: filtering, deduplication, mixing and packing.

Documents are read from the ``doc_id`` and ``text`` columns. Operators that add columns preserve all rows and all other
columns, and overwrite any existing column with the same name as an output column.
"""
