"""Operators that turn raw pages, documents and conversations into training data for language models.

Each operator takes DataFrames and returns a DataFrame. `queries` applies them to a directory of tables.
"""
