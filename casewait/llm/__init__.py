"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to
a table of a tables folder. Nothing else in the library imports this
subpackage.
"""
