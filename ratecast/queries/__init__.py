"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that run a job create a temporary lake for it and return the output the job wrote. The `*_SQL`
constant next to a query is the equivalent DuckDB SQL; the tests compare their results.
"""
