"""Predefined queries over a loan book.

Each query takes a SparkSession and the directory containing the loan book's tables, and returns a DataFrame. The
``*_sql`` modules provide independent reference implementations in DuckDB SQL for the tests to compare against.
"""
