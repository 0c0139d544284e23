"""Runnable batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module is a DuckDB SQL reference implementation of its
sibling module, and the tests check that their results match.
"""
