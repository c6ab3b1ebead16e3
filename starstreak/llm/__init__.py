"""Operators that prepare a text corpus for training language models.

They take documents with `doc_id` and `text` columns and ignore columns they don't reference. The
rest of the library doesn't depend on this package. See this package's `README.md` for an overview.
"""
