"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames plus the job that runs it on a
folder of tables.  Nothing outside this package imports it.
"""
