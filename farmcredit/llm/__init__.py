"""Preparing a text corpus for language-model training.

The operators take and return DataFrames; ``jobs`` applies each to its whole table. ``arrays`` and
``tokenizer`` hold the vectorized steps that run inside tasks. The rest of the library does not
depend on this package.
"""
