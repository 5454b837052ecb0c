"""Preparation of language-model training data: cleaning, de-duplication, tokenizing, packing and search.

Nothing else in the library imports this package.
"""
