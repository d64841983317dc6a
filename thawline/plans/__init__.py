"""Predefined queries. Each takes a SparkSession and a directory of gage network tables, and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. To choose the output
directory, call the job in ``thawline.jobs`` directly.
"""
