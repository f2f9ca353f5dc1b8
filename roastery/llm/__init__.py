"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents, web pages or
embeddings; ``queries`` applies them to a folder of such tables.
"""
