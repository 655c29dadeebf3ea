"""The lender's batch jobs, composed from the operators and models.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also take ``out_dir``; see :class:`scorekit.sources.outputs.Outputs`. The ``*_sql`` modules
contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
