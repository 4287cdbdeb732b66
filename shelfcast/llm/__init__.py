"""Text preprocessing for language model training: filtering, deduplication, mixing, encoding and storage.

A *document* is a row with an integer ``doc_id`` and a ``text``; some operators also read its ``lang`` or ``source``.
A *word* is a sequence of characters other than ASCII whitespace. Operators that return their input columns pass
through any extra columns regardless of name, except that an output column overwrites an input column of the same name.
"""
