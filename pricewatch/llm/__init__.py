"""Preparation of large text collections for language-model training.

Each module holds one operation over a table of documents or web pages; ``jobs``
applies them to the tables of a data folder.
"""
