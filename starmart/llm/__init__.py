"""Prepare text corpora for language model training: filter, deduplicate, score, tokenize, pack.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (an integer) and
``text`` columns and follows these conventions:

- Null text is treated as empty, and texts are always processed in full.
- A null ``doc_id`` sorts last.
- Every input row produces a result, and duplicate rows produce identical results.
- Other columns are passed through, unless overwritten by an output column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
