"""Operators that prepare text for language-model training: read, filter, deduplicate, mix, format and tokenize.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string, and text is processed in full, without truncation.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- An empty input DataFrame produces an empty result with the usual output schema.
- Columns that an operator does not read do not affect it. If a pass-through column has the same name as an
  output column, the output column overwrites it.
"""
