"""Operators that prepare text for training language models.

Nothing else in the library imports this package. Each module implements one operator, and `queries`
applies them to the tables in a corpus directory.
"""
