"""Operators for preparing language-model training data.

Each module holds one operator as a function ``DataFrame -> DataFrame``; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this subpackage.
"""
