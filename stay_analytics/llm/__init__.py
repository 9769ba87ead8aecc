"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to a folder of
tables. The heavy part of each runs either as DataFrame expressions or over
Arrow batches inside Spark tasks; see :mod:`stay_analytics.llm.words` for the
word arrays that the text operators share.
"""
