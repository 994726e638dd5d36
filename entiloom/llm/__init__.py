"""Operators that turn a corpus into training data for language models.

See the README in this directory for an overview. Nothing else in the library depends on this package.
"""
