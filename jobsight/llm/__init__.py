"""Operators that prepare text for language-model training.

Nothing else in the library depends on this subpackage. Each operator takes and returns
DataFrames; ``jobs`` holds the functions that apply them to the stored tables.
"""
