"""Preserve input columns through joins without name collisions with internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a single ``row`` struct and append ``extra_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def unpack_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand ``row`` into columns. Each of ``result_columns`` replaces the column of the same name or is appended."""
    names = df.schema["row"].dataType.names
    row_columns = [
        result_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in names
    ]
    return df.select(
        *row_columns, *(value.alias(name) for name, value in result_columns.items())
    )
