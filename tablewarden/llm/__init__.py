"""Text preprocessing for LLM training: scanning, filtering, deduplication, mixing, packing and token files.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as empty, a null ``doc_id`` is handled like any other id, duplicate rows produce duplicate results, empty input
produces empty output, text is never truncated, and columns that an operator does not reference are ignored.
"""
