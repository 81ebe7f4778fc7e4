"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Operators that add columns overwrite any
input column of the same name and pass all other columns through unchanged. Invalid UTF-8 bytes
are decoded as the Unicode replacement character.
"""
