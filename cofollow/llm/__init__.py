"""Preparing text corpora for training: deduplication, secrets, languages, tokens, packing.

Each operator is a function from DataFrames to DataFrames in a module of its own;
:mod:`cofollow.llm.queries` applies them to the tables of a data folder.
"""
