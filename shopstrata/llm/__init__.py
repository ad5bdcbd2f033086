"""Operators that prepare text corpora for training language models.

Unless documented otherwise, the input is a DataFrame with an integer ``doc_id`` and a string ``text``. Both columns
are nullable and duplicate rows are allowed. A *word* is a sequence of characters delimited by ASCII whitespace.
"""
