"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and column names, and documents how it handles nulls, empty strings
and duplicate rows. Text is never truncated, and empty input produces an empty result.
"""
