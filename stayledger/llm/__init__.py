"""Operators that turn web pages and raw documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``. Unless documented
otherwise, operators treat null text as empty, process texts without truncation, handle rows with null or duplicate
IDs like any other row, ignore extra columns, and return an empty result for empty input.

Nothing else in the library imports this package.
"""
