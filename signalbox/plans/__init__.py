"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write output do so in a new folder under ``spark.checkpoint.dir``, then read it back and
return it. Streaming queries run until their input is drained. To maintain a table at a custom location,
call the underlying job in :mod:`signalbox.streaming` or :mod:`signalbox.jobs` directly.
The ``*_sql`` modules contain the equivalent DuckDB SQL that the queries are tested against.
"""
