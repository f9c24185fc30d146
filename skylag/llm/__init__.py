"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only its documented columns, so extra input columns never cause name collisions.
"""
