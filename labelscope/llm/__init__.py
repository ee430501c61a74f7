"""Operators that prepare text for training language models.

Each module is one operator over a table of documents (or vectors). They take
any DataFrame holding the named columns, ignore further columns, and return a
DataFrame; ``queries`` applies them to the tables of a data folder.
"""
