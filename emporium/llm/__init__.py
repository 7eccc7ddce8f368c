"""Operators that turn a table of raw documents into language-model training data.

Documents are a DataFrame with ``doc_id`` (integer), ``text`` and any further columns. Every
operator works on whole texts and treats a null text as an empty one unless it says otherwise.
"""
