"""Text corpus preparation for LLM training: filtering, scoring, search, deduplication, packing and sharding.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. The following rules apply to
all of them; operator-specific behavior is described in each docstring:

- Null text is treated as an empty string. A null ``doc_id`` is a valid id and sorts last.
- Texts are never truncated, regardless of length.
- Duplicate rows are treated as separate documents, each with its own output row.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names.
"""
