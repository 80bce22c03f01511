"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and parameters and returns
a DataFrame.  ``jobs`` applies every operator to the tables of a folder.
Nothing else in the library imports this package.
"""
