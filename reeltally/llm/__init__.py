"""Text corpus preparation for language model training. See README.md in this directory.

This package uses the library's shared helpers; no other part of the library depends on it.
"""
