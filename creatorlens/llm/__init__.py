"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of texts, urls or vectors;
`queries` applies them to whole tables.
"""
