"""Preparation of text corpora for language-model training.

Each module holds one operation with its own general functions and, at its end, the job
``(spark, base) -> DataFrame`` that applies it to a whole table of the folder ``base``.
"""
