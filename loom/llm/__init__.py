"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator: a general function on DataFrames with its parameters,
and a query function of ``(spark, root)`` that applies it to the tables under ``root``.
"""
