"""Operators for preparing language-model training data.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, ...) or an ``embeddings`` table. All of them process whole texts and
whole tables, read only the columns they need, and accept extra columns.
``queries`` applies them with production settings to a folder of tables.
"""
