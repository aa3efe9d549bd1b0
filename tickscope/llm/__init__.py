"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with the columns `doc_id` and `text`; vector operators take one
with `vec_id` and `embedding`. Each operator documents how it handles nulls, duplicate rows and
extra columns. Nothing else in the library depends on this package.
"""
