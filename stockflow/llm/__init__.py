"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`stockflow.llm.queries` applies them to the tables of a data folder.
"""
