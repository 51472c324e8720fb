"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and ignore columns they do not reference.
Null text is treated as an empty string. Nothing else in the library depends on this package.
"""
