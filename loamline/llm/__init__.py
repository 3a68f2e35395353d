"""Operators that prepare a text corpus for language model training.

Operators that take a DataFrame of documents keyed by ``doc_id`` handle edge cases consistently:

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last.
- Null text is treated as an empty string.
- Extra columns do not affect an operator, regardless of their names.
- Empty input produces an empty DataFrame with the usual schema.
"""
