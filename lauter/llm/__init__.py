"""LLM training data preparation: filtering, deduplication, scoring, tokenisation and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and rows with a null `doc_id` are dropped.
- Texts are never truncated, regardless of length.
- Duplicate rows are processed, counted and returned once per occurrence.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

A word is a run of characters other than ASCII spaces, tabs, line breaks and form feeds.
"""
