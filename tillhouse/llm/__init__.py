"""Filter, deduplicate and tokenize text for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- ``doc_id`` may be null or non-unique. Rows are identified by the combination of id and text.
- Other columns are ignored regardless of name. The ``drop_*`` and ``redact_*`` variants pass them through unchanged.
- Operators that need a pass over the corpus run eagerly and materialize their tables in the shared folder.
"""
