"""Operators that prepare text corpora, embeddings and chats for language-model training.

Every operator takes DataFrames and column names and returns only the columns it documents,
so extra columns of the input, whatever their names, never clash with its results.
"""

from stockflow.functions.shipping import ship_by_value

ship_by_value(__name__)  # and with it every module of this package
