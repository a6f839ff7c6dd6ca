"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages;
:mod:`cabflow.llm.jobs` applies them to a folder of tables.
"""
