"""Operators that turn a table of documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as an empty string. Text is never truncated on read.
- A null id, language or source is treated as a regular value. Duplicate ids and rows are allowed.
- Empty input produces an empty result with the usual schema.
- Extra columns pass through regardless of name, except that a column added by the operator
  overwrites an input column with the same name.
"""
