"""Preparing text corpora for language-model training.

Each module holds one operator: it takes DataFrames and parameters and returns
a DataFrame. ``queries`` applies the operators to the tables of a folder.
"""
