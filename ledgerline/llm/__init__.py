"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface and a job over the ``documents`` (or
``embeddings``) table of a folder. Rows are plain DataFrames: ``doc_id`` names a document and
``text`` holds it; other columns are ignored unless a function says otherwise.
"""
