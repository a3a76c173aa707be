"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with a DataFrame interface; ``jobs`` applies them to the
corpus tables ``documents``, ``pages``, ``benchmark`` and ``embeddings`` of one folder.
"""
