"""Preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames, plus a job of ``(spark, sf_dir)``
that applies it to the whole ``documents`` or ``pages`` table in ``sf_dir``.  Text work runs in
Arrow batches on the executors; grouping, joining and ranking are Spark's.
"""
