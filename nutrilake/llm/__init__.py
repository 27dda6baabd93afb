"""Prepare a text corpus for training a language model: score, filter, deduplicate, decontaminate and pack it.

Operators take documents as a DataFrame with a bigint ``doc_id`` and a string ``text``. They select only the columns
they need, so extra columns never affect them or cause name collisions.
"""
