"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- Each input row produces one output row with all its columns. A result column overwrites an input
  column of the same name; no other name collisions are possible.
- When documents are compared, rows with the same ``doc_id`` and ``text`` count as one document and
  get the same result. Rows with a null ``doc_id`` are excluded from comparison.

Nothing else in the library depends on this package.
"""
