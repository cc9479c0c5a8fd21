"""Operators that prepare text for training language models.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars) or an ``embeddings`` table (vec_id, embedding).
``gridshare.llm.queries`` applies them to a whole table folder.
"""
