"""Preparing text corpora for language-model training: filters, de-duplication, tokens.

Every operator takes DataFrames and returns a DataFrame. ``costscope.llm.queries``
applies each one to the tables of a data folder.
"""
