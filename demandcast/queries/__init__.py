"""Predefined queries: functions that take ``(spark, tables_dir)`` and return a DataFrame.

Each query runs a job or operator on the tables in a folder. Any output is published to a new
folder under ``spark.checkpoint.dir``; call the job in ``plans`` directly to set the output path.

A ``*_SQL`` constant after a query is the equivalent DuckDB SQL, run against views named after
the tables. It is written independently of the Spark code, and the tests compare their results.
"""
