"""Operators that turn raw text into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is a valid ID and sorts last. Rows with the same ID but different text are distinct
  documents.
- Other columns are ignored, regardless of their names. Functions that filter documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
