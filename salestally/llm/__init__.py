"""Operators that prepare text corpora for training language models.

Every operator takes a ``documents`` table (doc_id, text, lang, source,
n_chars) or any table with a ``doc_id`` and a ``text`` column; each module
describes one operator. Nothing else in the library imports this package.
"""
