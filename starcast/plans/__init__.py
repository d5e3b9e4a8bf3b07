"""Batch jobs. Each takes a SparkSession and paths, writes any outputs, and returns a DataFrame.

`data_dir` holds the input tables. `output_dir` is where a job writes its tables and models and
reads those of upstream jobs. If it is omitted, the job uses a new shared directory.
"""
