"""Preparation of text, pages and embeddings for training language models.

Each module holds one operator from DataFrames to DataFrames; ``queries``
applies them to the tables ``documents``, ``pages`` and ``embeddings``.
"""
