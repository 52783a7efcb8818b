"""Preparing text corpora for language-model training.

Each module holds one operation on a corpus: filters, duplicate removal,
source mixing, scoring, redaction and packing. All take DataFrames; ``jobs``
applies them to stored tables with their usual settings.
"""
