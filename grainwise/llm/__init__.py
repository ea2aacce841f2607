"""Preparing text corpora for training language models.

Each module holds one operation with a general interface on DataFrames and,
at its end, the job that applies it to the corpus tables.
"""
