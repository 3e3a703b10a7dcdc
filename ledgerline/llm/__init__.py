"""Operators for preparing text, web pages and vectors for language-model training.

Each module holds one operator on DataFrames and can be used by itself;
``queries`` applies them to the standard tables.
"""
