"""Text corpus preparation for language model training: filtering, deduplication, decontamination and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and returns one output row per
input row. Unless documented otherwise:

- Null text is treated as empty, and long text is never truncated.
- A document is identified by both its id and its text. Rows that share only the id are different documents, and
  duplicate rows get identical results. Null ids are valid and sort last.
- Empty input produces empty output.
- Reports ignore all other columns, regardless of name. The ``drop_`` and ``keep_`` filters pass them through unchanged.
"""
