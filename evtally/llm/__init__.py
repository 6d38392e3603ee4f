"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator as functions of DataFrames; ``queries`` runs
them over the tables of a data folder.
"""
