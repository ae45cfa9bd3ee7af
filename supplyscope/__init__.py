"""Procurement analytics on Spark.

Operators are plain functions from DataFrames to a DataFrame. The ``plans``
package wires them into the named jobs that read a data folder and return a
result; ``sources`` reads and writes tables; ``streaming`` holds the
incremental feed jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
