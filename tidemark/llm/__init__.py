"""Preparation of text corpora and vectors for language-model training.

Each module holds one operator over DataFrames; :mod:`tidemark.llm.jobs` applies them to the tables
below a folder. Nothing else in the library imports this subpackage.
"""
