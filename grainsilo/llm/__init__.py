"""Preparing text corpora for training language models: filtering, de-duplication, formatting, packing, search.

Each module holds one operator with a general interface over DataFrames, and the
job that applies it to the tables ``documents``, ``pages``, ``conversations`` or
``embeddings`` of a folder.
"""
