"""Preprocessing of web pages and documents into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text``, with ``page_id``, ``url`` and ``html``, or with ``vec_id``
and ``embedding``. They read only their required columns, so extra columns may have any name. ``queries`` applies each
operator to the tables in an input directory. Nothing else in the library depends on this package.
"""
