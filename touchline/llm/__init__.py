"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenize and archive.

Nothing else in the library imports this package.
"""
