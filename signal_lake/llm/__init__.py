"""Preparing text for language-model training: tokens, shards, filters, near copies, packing.

Every operator takes a DataFrame and the name of its text column and returns
a DataFrame. Columns that an operator adds replace columns of the same name.
A null text counts as an empty one.
"""
