"""Training corpus preparation: scans, filters, deduplication, mixing, search and repair.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless an operator's
docstring says otherwise, edge cases are handled as follows:

- Null text is treated as empty. Texts are processed in full, regardless of length.
- Scans return one row per input row, so duplicate rows get identical results.
- A null ``doc_id`` stays null, and sorts last wherever ids determine precedence.
- Other columns are never read, whatever their names. Reports omit them; filters pass them through.
- Empty input produces an empty result with the usual schema.
"""
