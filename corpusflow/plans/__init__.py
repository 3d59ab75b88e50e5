"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that persist tables write them to the application's scratch directory; use
``corpusflow.jobs`` and ``corpusflow.streaming`` for durable storage. Each ``*_sql`` module defines
the expected results of the corresponding queries in DuckDB SQL, and the tests compare the two.
"""
