"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Per-document operators are column
functions, so they never shuffle, give duplicate rows the same result and ignore other columns.
"""
