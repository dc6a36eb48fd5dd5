"""Prepare training data for language models: filter, repair, deduplicate, score, tokenize and pack a corpus.

All operators handle edge cases the same way:

- Every row is a document. Its id and text may be null, and duplicate rows are allowed. Null text is treated as empty.
- Texts are never truncated. An empty input produces an empty result with the usual schema.
- Operators read only the specified columns. Other columns may have any name: operators that report on documents
  drop them, and operators that filter or rewrite documents pass them through unchanged.
- Reused intermediate results are written to shared storage, so losing an executor only reruns its running tasks.
"""
