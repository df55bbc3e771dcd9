"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; `queries` applies them to the
`documents`, `pages` and `embeddings` tables of a folder.
"""
