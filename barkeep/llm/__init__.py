"""Prepare a text corpus for training a language model: filter, deduplicate, mix, tokenize, pack and search.

Nothing else in the library depends on this package.
"""
