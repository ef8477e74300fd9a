"""Prepare text for training language models: filter, deduplicate, mix, format and tokenize it.

Nothing else in the library depends on this package. Operators that add columns to their input
overwrite columns of the same name and preserve all others.
"""
