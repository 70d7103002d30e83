"""Text preprocessing for language model training: filtering, deduplication, formatting, tokenization and archiving.

Operators take documents with ``doc_id`` and ``text`` columns. Those that add columns overwrite input columns of the
same name and pass all others through. Nothing else in the library depends on this package.
"""
