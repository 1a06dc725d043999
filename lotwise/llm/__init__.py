"""LLM training data preparation: filtering, deduplication, scoring, mixing and tokenization.

Operators take DataFrames with ``doc_id`` and ``text`` columns. ``jobs`` applies them to a directory of
tables. Nothing else in Lotwise depends on this package.

Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- ``doc_id`` may be null or duplicated. Each input row produces one output row.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, unless overwritten by an output column of the same name.
"""
