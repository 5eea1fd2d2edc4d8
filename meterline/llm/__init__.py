"""Preparing text, pages and embeddings as training data.

Each module holds one operator as a function over DataFrames, and the job that
applies it to the tables of a folder. Nothing outside this package imports it.
"""
