"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents (or vectors);
``jobs`` applies them to the tables of a folder. Nothing outside this
subpackage imports it.
"""
