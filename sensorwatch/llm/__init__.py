"""Preparing text, vectors and crawl captures for training language models.

Each module holds one operator (DataFrame in, DataFrame out) and, below it, the
job that applies it to a table of a landing folder.
"""
