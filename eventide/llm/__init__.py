"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a job of
``(spark, folder)`` that applies it to the tables in a folder.
"""
