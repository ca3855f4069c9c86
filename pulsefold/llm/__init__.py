"""Text preprocessing for LLM training: cleaning, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`, and
handles edge cases the same way:

- Each row is one document. Duplicate rows and rows that share an id are separate documents, each
  with its own result. Identical rows count as exact duplicates of each other.
- Null ids are preserved and sort last.
- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names. Filters pass them through unchanged.
"""
