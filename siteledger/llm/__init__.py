"""Operators for preparing language-model training data.

Each module holds one operator on a DataFrame of texts; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this
subpackage.
"""
