"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to a
folder of tables.  Operators read only the columns they are told to, so further
columns of the input, whatever their names, neither matter nor come back.
"""
