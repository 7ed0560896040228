"""Operators for building language-model training corpora from text, pages and embeddings.

Every operator takes and returns DataFrames.  ``queries`` applies each one to the
tables of a folder with production parameters.
"""
