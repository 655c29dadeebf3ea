"""Variants of a data extract covering edge cases that are rare in real data."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from scorekit.plans.lending import (
    APPLICANT_KEY,
    HISTORY_TABLES,
    ID_COLUMNS,
    INTAKE,
    LABEL,
    LATER,
    LATER_HISTORY,
    TEST,
    TRAIN,
)

TABLES = (TRAIN, TEST, LATER, *HISTORY_TABLES, INTAKE, *LATER_HISTORY.values())

# Synthetic category levels that exercise quoting, escaping, case folding and sorting.
EDGE_CASE_LEVELS = (
    "",
    " ",
    "a.b",
    "A.B",
    "it's",
    "tick`",
    "back\\slash",
    "${x}",
    "10000",
    "～",
    "😀",
    "a\nb",
)

# Synthetic CSV lines that are either malformed or unusual but valid.
EDGE_CASE_LINES = (
    None,
    "",
    " ",
    ",,,,,,,,,,",
    '+7,"a ""b"", c","","NA",1e3,.5,5.,-2147483648,2147483647, No ,-0',
    '8,a"b,N,x,1,1,1,1,1,No,1',
    '9,"a"b,N,x,1,1,1,1,1,No,1',
    '10, "a",N,x,1,1,1,1,1,No,1',
    "11,a,N,x,1e999,1,1,1,1,No,1",
    "12,a,N,x,Infinity,1,1,1,1,No,1",
    "13,a,N,x,1d,1,1,1,1,No,1",
    "14,a,N,x, 1,1,1,1,1,No,1",
    "15,a,N,x,1,1,1,2147483648,1,No,1",
    "16,a,N,x,1,1,1,1.0,1,No,1",
    "9223372036854775807,a,N,x,1,1,1,1,1,No,1",
    "9223372036854775808,a,N,x,1,1,1,1,1,No,1",
    "17,a,N,x,1,1,1,1,1,No,1\n",
    '18,a,N,"two\nlines",1,1,1,"0000000000000000000001",1,No,"2"',
    '19,a,N,"' + 'long, ""quoted"" ' * 5000 + '",1,1,1,1,1,No,1',
    '20,a,N,"' + 'never, ""closed"" ' * 5000,
    "21,a,N,x,1,1,1,1,1,No,1,",
    "٢٢,a,N,x,1,1,1,1,1,No,1",
)


def write_empty_tables(source_dir: str, out_dir: Path) -> str:
    for name in TABLES:
        empty_table = pq.read_schema(f"{source_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, out_dir / f"{name}.parquet")
    return str(out_dir)


def write_edge_case_tables(source_dir: str, out_dir: Path) -> str:
    """Copy the tables, injecting NaN, signed zeros, unusual strings, key skew, duplicate applications and malformed lines."""
    rng = Random(0)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == INTAKE:
            rows += [
                {
                    "line_id": 10**6 + i,
                    "file_name": "odd.csv",
                    "line_no": i + 2,
                    "line_text": text,
                }
                for i, text in enumerate(EDGE_CASE_LINES)
            ]
        else:
            _inject_cell_edge_cases(rows, table.schema, rng)
        if name == TRAIN:
            _inject_application_edge_cases(rows)
        elif name == TEST:
            rows[0][APPLICANT_KEY] = 100001
        elif name in HISTORY_TABLES and APPLICANT_KEY in table.schema.names:
            for row in rows[::3]:
                row[APPLICANT_KEY] = 100001
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


def _inject_cell_edge_cases(rows: list[dict], schema: pa.Schema, rng: Random) -> None:
    for field in schema:
        if field.name in (*ID_COLUMNS, LABEL):
            continue
        edge_case_values = [None]
        if pa.types.is_floating(field.type):
            edge_case_values += [float("nan"), 0.0, -0.0]
        elif pa.types.is_integer(field.type):
            edge_case_values += [0, -1]
        elif field.name in (
            "occupation",
            "credit_type",
            "decision",
            "contract_status",
            "status",
        ):
            edge_case_values += EDGE_CASE_LEVELS
        for row in rng.sample(rows, len(rows) // 8):
            row[field.name] = rng.choice(edge_case_values)


def _inject_application_edge_cases(rows: list[dict]) -> None:
    for i, row in enumerate(rows):
        if i % 3 == 0:
            row.update(
                {
                    name: value
                    for name, value in rows[0].items()
                    if name not in (APPLICANT_KEY, LABEL)
                }
            )
        row["home_yard_avg"] = None
        row["ext_score_3"] = float("nan")
        row["days_registration"] = -7.0 if i == 1 else None
        row["flag_doc_1"] = int(i % 3 == 1)
