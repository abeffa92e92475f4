"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that applies it to the
`documents` table of a folder of Parquet tables.
"""
