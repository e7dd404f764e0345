"""Preparation of text corpora for training language models: scoring, cleaning, deduplication, mixing and packing.

Operators read only the columns listed in their docstrings, usually `doc_id` and `text`.
A *word* is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
