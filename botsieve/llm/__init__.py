"""Operators that prepare text and vectors for training language models.

Every operator takes DataFrames and column names and returns a DataFrame; beside it
stands a job ``(spark, folder) -> DataFrame`` that applies it to the landed tables.
Heavy text work runs over Arrow batches with the numpy helpers of ``textbytes``.
"""
