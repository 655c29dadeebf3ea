"""Strict CSV line parsing that classifies every input line as skipped, rejected or accepted.

The input has one row per line: ``file_name``, ``line_no`` (1 is a file's header) and ``line_text``;
:mod:`scorekit.sources.text_files` builds it from files. Spark's built-in CSV reader repairs stray quotes
and pads short records, so it cannot distinguish valid lines from malformed ones. These expressions
validate lines in the JVM and work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from scorekit.functions.sql import array, literal, quote_identifier, quote_identifiers
from scorekit.sources.fields import count_field_kinds, is_missing, parse_field

# A field is either fully quoted or contains no quotes. The possessive quantifiers prevent
# backtracking and recursion, regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: str) -> str:
    """The unquoted fields of a line as an array; null if it has a stray or unclosed quote."""
    unquote_expr = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_RECORD_PATTERN}'
        THEN transform(regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),'), f -> {unquote_expr}) END"""


@dataclass(frozen=True)
class RecordLayout:
    """The schema of a CSV record and its required fields.

    ``line_key`` lists the columns that link an accepted record to its source line.
    """

    schema: StructType
    required: Sequence[str] = ()
    line_key: Sequence[str] = ("line_id",)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields, each line's ``outcome``, and the first validation error of rejected lines.

        Headers and empty lines are 'skipped'. Every other line is 'rejected' or 'accepted'. The raw text
        of accepted lines is set to null. ``fault`` is the error code, and ``reason`` is the error message.
        """
        outcome_expr = """CASE WHEN line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
                          WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END"""
        return (
            lines.selectExpr("*", f"{split_fields('line_text')} AS fields")
            .selectExpr("*", *self.typed_fields("fields"))
            .selectExpr("*", f"{self.first_fault('fields')} AS first_fault")
            .selectExpr("*", "first_fault[0] AS fault", "first_fault[1] AS reason")
            .selectExpr(
                "* EXCEPT (fields, first_fault, line_text)",
                f"{outcome_expr} AS outcome",
                "nvl2(reason, line_text, NULL) AS line_text",
            )
        )

    def typed_fields(self, fields: str) -> list[str]:
        """Return SQL that casts each string in the ``fields`` array to its schema column, or null if invalid."""
        return [
            f"{parse_field(f'get({fields}, {i})', field.dataType)} AS {quote_identifier(field.name)}"
            for i, field in enumerate(self.schema)
        ]

    def first_fault(self, fields: str) -> str:
        """Return SQL for the first validation error as a [code, reason] array, or null if the row is valid.

        The row must already have the columns from :meth:`typed_fields`.
        """
        missing_exprs = {
            name: is_missing(f"get({fields}, {i})")
            for i, name in enumerate(self.schema.names)
        }
        non_string_cols = [
            field.name
            for field in self.schema
            if not isinstance(field.dataType, StringType)
        ]
        checks = [
            ("bad_quote", "stray or unclosed quote", f"{fields} IS NULL"),
            (
                "field_count",
                "wrong number of fields",
                f"size({fields}) != {len(self.schema)}",
            ),
            *(
                ("missing_key", f"missing {name}", missing_exprs[name])
                for name in self.required
            ),
            *(
                (
                    "bad_number",
                    f"invalid {c}",
                    f"{quote_identifier(c)} IS NULL AND NOT {missing_exprs[c]}",
                )
                for c in non_string_cols
            ),
        ]
        branches = (
            f"WHEN {condition} THEN {array(map(literal, error))}"
            for *error, condition in checks
        )
        return f"CASE {' '.join(branches)} END"

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the ``line_key`` and typed fields of every accepted line."""
        return parsed_df.where("outcome = 'accepted'").select(
            *self.line_key, *quote_identifiers(self.schema.names)
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the quarantine table: each rejected line's source location, raw text and first error."""
        lineage_cols = dict.fromkeys([*self.line_key, "file_name", "line_no"])
        return parsed_df.where("outcome = 'rejected'").select(
            *lineage_cols, "line_text", "fault", "reason"
        )

    def account(self, parsed_df: DataFrame) -> DataFrame:
        """For each file, count the lines by outcome and the null fields in accepted lines."""
        null_count_expr = " + ".join(
            f"int({name} IS NULL)" for name in quote_identifiers(self.schema.names)
        )
        return parsed_df.groupBy("file_name").agg(
            F.expr("count_if(outcome = 'skipped') AS n_skipped"),
            F.expr("count_if(outcome = 'rejected') AS n_rejected"),
            F.expr("count_if(outcome = 'accepted') AS n_accepted"),
            F.expr(f"sum(if(outcome = 'accepted', {null_count_expr}, 0)) AS n_missing"),
        )


def infer_columns(lines: DataFrame, width: int) -> DataFrame:
    """Infer the name and type of each of ``width`` columns, and count its values by kind.

    Uses every well-formed data line with exactly ``width`` fields. Names come from the earliest header.
    """
    records = lines.where("line_no != 1").selectExpr(
        f"{split_fields('line_text')} AS fields"
    )
    kind_counts = count_field_kinds(
        records, f"if(size(fields) = {width}, fields, NULL)", width
    )
    column_names_df = (
        lines.where("line_no = 1")
        .selectExpr("min_by(line_text, line_id) AS header")
        .selectExpr(
            f"posexplode(slice({split_fields('header')}, 1, {width})) AS (slot, name)"
        )
        .selectExpr("slot + 1 AS position", "name AS column_name")
    )
    return kind_counts.join(
        F.broadcast(column_names_df), "position", "left"
    ).selectExpr(
        "position",
        "column_name",
        "data_type",
        "n_missing",
        "n_integer",
        "n_decimal",
        "n_text + n_timestamp AS n_text",
    )
