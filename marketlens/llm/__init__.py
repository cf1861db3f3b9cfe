"""Operators for preparing text corpora at scale: cleaning, de-duplication, mixing, encoding.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
the tables of a folder.  Nothing else in the library depends on this package.
"""
