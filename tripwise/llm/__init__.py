"""Preparing text corpora for training language models.

Each module holds one operator on documents, pages or conversations. The
functions that take ``(spark, root)`` apply an operator to a whole table of
the data folder ``root``.
"""
