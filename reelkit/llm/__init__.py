"""Operators for preparing text corpora: cleaning, deduplication, scoring, encoding, search.

Each module holds one operator with a general interface over DataFrames, plus a thin job
``job(spark, data_dir)`` that applies it to the tables of a folder.  Operators read only the
columns they name, so further columns never matter, and return columns of their own.
"""
