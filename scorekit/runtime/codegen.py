"""Limit the size of the methods Spark generates for wide rows so that they can be JIT-compiled."""

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
_MAX_COMPILED_BYTES = 8000


def limit_generated_methods(spark: SparkSession) -> None:
    """Cap the generated method size at the JVM's JIT limit, unless the session already sets a limit."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, _MAX_COMPILED_BYTES)
