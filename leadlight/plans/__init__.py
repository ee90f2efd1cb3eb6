"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that also write files take an ``output_dir``. If it is omitted, the files go to a scratch
directory that exists for the lifetime of the application.

The ``*_sql`` modules reimplement the jobs with exact results in DuckDB SQL, and the tests compare the two.
"""
