"""Operators that turn raw web text into training data, and the queries that apply them.

Nothing else in the library imports this package.
"""
