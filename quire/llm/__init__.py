"""Preparing text for language-model training: filtering, deduplication, mixing, tokenising.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source`` and whatever other columns it has); ``jobs`` applies them to a
folder of tables. Operators read whole texts, treat a null text as empty, and
ignore columns they don't name.
"""
