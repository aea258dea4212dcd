"""Preparation of text corpora for language-model training.

Each module is one operation on a table of documents (or embeddings); nothing
else in the library imports this package.  ``reports`` applies the operations to
the tables of a data folder.
"""
