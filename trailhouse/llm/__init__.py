"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` runs them over a folder
of input tables. Nothing else in the library depends on this subpackage.
"""
