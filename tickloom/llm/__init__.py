"""Preparation of text corpora for training language models. Nothing else in the library depends on this package.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Operators pass all other columns through,
overwriting any that share a name with an output column. Empty input produces an empty result with the usual schema.
"""
