"""Text corpus preparation for language model training: filtering, deduplication, mixing and batching.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`. They handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- IDs may be null or duplicated. When IDs are used as a tiebreaker, nulls sort last.
- Operators that report on documents return one row per input row and ignore columns they don't need.
  Operators that filter or rewrite documents preserve the input columns, regardless of their names.
- Empty input produces an empty result.
"""
