"""Prepare a text corpus for training a language model: extract, filter, deduplicate, mix and pack.

Operators follow these conventions unless documented otherwise:

- A documents table has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- Every row is a separate document, even if another has the same ID, the same text or both.
- Null IDs sort last.
- Additional columns may have any name. Filters pass them through unchanged, and reporting
  operators ignore them.
- Texts are never truncated, and empty input produces empty output.

Most operators run Spark jobs eagerly and checkpoint intermediate results to the directory set by
``spark.checkpoint.dir``.
"""
