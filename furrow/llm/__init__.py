"""Preparing text corpora for language-model training: filtering, deduplication, scoring, formatting and mixing.

Each module holds one operator with its own interface, and a ``*_report``
function that applies it to the ``documents`` or ``conversations`` table of a
folder of Parquet tables.
"""
