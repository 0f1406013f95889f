"""Operators that prepare text for training language models.

Each module holds one operator with its own interface and, at its end, the job that applies
it to the tables of a folder. Results carry the document's id and never the other columns
of the input, so extra columns cannot clash with result columns.
"""
