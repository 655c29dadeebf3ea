"""Column selection and naming helpers. These functions only inspect schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType


def columns_of_type(
    frame: DataFrame, data_type: type[DataType], exclude: Iterable[str] = ()
) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, data_type) and field.name not in excluded
    ]


def numeric_columns(frame: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return columns_of_type(frame, NumericType, exclude)


def text_columns(frame: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return columns_of_type(frame, StringType, exclude)


def other_columns(frame: DataFrame, exclude: Iterable[str]) -> list[str]:
    return columns_of_type(frame, DataType, exclude)


def columns_between(frame: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    names = frame.columns
    for name in (first, last):
        if name not in names:
            raise ValueError(f"no column {name!r} among {names}")
    return names[names.index(first) : names.index(last) + 1]


def columns_at(frame: DataFrame, *spans: int | range) -> list[str]:
    """Return the column names at the given zero-based indices or index ranges, in argument order."""
    names = frame.columns
    return [
        names[i]
        for span in spans
        for i in (span if isinstance(span, range) else [span])
    ]


def type_name(data_type: DataType) -> str:
    """Return the type name used in reports, where ``timestamp_ntz`` is shown as ``timestamp``."""
    return data_type.simpleString().removesuffix("_ntz")


def sanitize_column_names(
    labels: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Return a unique, Spark-safe column name for each label, leaving labels unchanged where possible.

    Spark column names are case-insensitive, so given ``kind_Shop`` and ``kind_shop``, the second becomes
    ``kind_shop#2``. Spark also substitutes ``${...}`` in SQL expressions, even inside quoted identifiers.
    """
    used_names = {_fold_case(name) for name in taken}
    names = []
    for label in labels:
        name = base_name = label.replace("${", "$_{")
        suffix = 1
        while _fold_case(name) in used_names:
            suffix += 1
            name = f"{base_name}#{suffix}"
        used_names.add(_fold_case(name))
        names.append(name)
    return names


def _fold_case(name: str) -> str:
    """Normalize case so that names the JVM considers equal also match here, including dotted and dotless i."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
