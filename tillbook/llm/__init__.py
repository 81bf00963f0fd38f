"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames; the
jobs over a snapshot folder are in :mod:`tillbook.llm.jobs`.
"""
