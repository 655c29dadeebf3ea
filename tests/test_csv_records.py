"""Tests for CSV files with multiline quoted fields. All data is synthetic and targets edge cases."""

import gzip
from random import Random

import pytest
from pyspark.sql.types import StructType

from scorekit.plans.ingestion import csv_records_ingest, csv_records_sift
from scorekit.sources.csv_records import read_records
from scorekit.sources.csv_tables import read_csv, read_csv_with_lineage
from scorekit.sources.tables import load_table
from tests.support import assert_same_rows, read_pandas, session_settings

SCHEMA = StructType().add("id", "long").add("note", "string").add("tag", "string")
TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    ',"',
    '",',
    "\\",
    " ",
    "word",
    "7,x,y\n",
]
TEXT_FRAGMENTS += ["工房😀", "\0", "\uffff", "\ufffe1", "#"]


def make_records(n_records: int) -> list[tuple]:
    rng = Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) or None
        for _ in range(2 * n_records)
    ]
    texts[5] = "8,looks like,a record\n" * 100
    return list(zip(range(n_records), texts[::2], texts[1::2]))


def encoded(value) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def to_csv_bytes(rows, line_end: str = "\n") -> bytes:
    return "".join(
        ",".join(map(encoded, row)) + line_end for row in [SCHEMA.names, *rows]
    ).encode()


def expected_lineage_rows(file_name: str, rows) -> list[tuple]:
    expected, line_number = [], 2
    for record_number, row in enumerate(rows, start=1):
        n_lines = 1 + sum(str(value).count("\n") for value in row)
        expected.append((file_name, record_number, line_number, n_lines, *row))
        line_number += n_lines
    return expected


def override_split_size(spark, n_bytes: int):
    file_settings = {
        "maxPartitionBytes": str(n_bytes),
        "openCostInBytes": "0",
        "maxPartitionNum": "12",
    }
    settings = {
        f"spark.sql.files.{name}": value for name, value in file_settings.items()
    }
    return session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )


@pytest.mark.parametrize("split_bytes", [9, 333, 1 << 20])
def test_records_and_lineage_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    rows = make_records(60)
    files = {
        "plain.csv": to_csv_bytes(rows),
        "a+b 100%.csv": "\ufeff".encode() + to_csv_bytes(rows[::-1], "\r\n")[:-2],
        "packed.csv.gz": gzip.compress(to_csv_bytes(rows)),
        "header.csv": to_csv_bytes([]),
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with override_split_size(spark, split_bytes):
        actual = sorted(
            map(tuple, read_csv_with_lineage(spark, str(tmp_path), SCHEMA).collect())
        )
    assert actual == expected_lineage_rows(
        "a+b 100%.csv", rows[::-1]
    ) + expected_lineage_rows("packed.csv.gz", rows) + expected_lineage_rows(
        "plain.csv", rows
    )


def test_parallel_read_of_one_file_matches_single_partition_read(spark, tmp_path):
    templates = [
        '{},5" pipe,"two\nlines"',
        '{},"a ""b""\n\n",',
        "",
        '{},x"y"z,"\n"',
        '{},"",",\n"""',
    ]
    file = tmp_path / "big.csv"
    file.write_text(
        'id,"the\nnote",tag\n'
        + "".join(templates[i % 5].format(i) + "\n" for i in range(2000))
    )
    with override_split_size(spark, 3000):
        actual_df = read_csv(spark, str(file))
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() >= 10
    expected_df = spark.read.csv(
        str(file), actual_df.schema, header=True, escape='"', multiLine=True
    )
    assert expected_df.rdd.getNumPartitions() == 1
    assert_same_rows(actual_df, expected_df)


def test_empty_lines_are_skipped_but_counted_in_line_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\nid\n\n"x\n\ny"\r\n\r\nz\n\n')
    actual = sorted(read_records(spark, str(tmp_path)).drop("file_name").collect())
    assert actual == [(0, 2, 1, "id"), (1, 4, 3, '"x\n\ny"'), (2, 8, 1, "z")]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            'id,note,tag\n1,a,b\n2,"never closed\n3,c,d\n',
            "quoted field of the record on line 3",
        ),
        ('id,tag,note\n1,"a\nb",c\n', "header does not name"),
        ('id,note,tag\n1,"a\nb"\n', "MALFORMED"),
    ],
)
def test_malformed_file_fails_the_load(spark, tmp_path, content, complaint):
    (tmp_path / "broken.csv").write_text(content)
    with override_split_size(spark, 8), pytest.raises(Exception, match=complaint):
        read_csv_with_lineage(spark, str(tmp_path), SCHEMA).collect()


def test_ingest_writes_typed_table_with_na_tokens_as_null(spark, tmp_path):
    (tmp_path / "in[1].csv").write_bytes(
        to_csv_bytes([(1, " NA\n", "NA"), ("n/a", "null", "Null")]).replace(
            b"id", b"ID"
        )
    )
    records = csv_records_ingest(
        spark,
        tmp_path / "in[1].csv",
        "id int, note string, tag string",
        tmp_path / "out",
    )
    assert sorted(records.drop("file_name").collect()) == [
        (1, 2, 2, 1, " NA\n", None),
        (2, 4, 1, None, None, "Null"),
    ]
    assert list(read_pandas(tmp_path / "out", "records")) == records.columns


def read_stored_rows(spark, directory, name: str) -> list[tuple]:
    return sorted(map(tuple, load_table(spark, str(directory), name).collect()))


@pytest.mark.parametrize("split_bytes", [9, 1 << 20])
def test_validation_preserves_valid_records_and_quarantines_the_rest(
    spark, tmp_path, split_bytes
):
    rows = make_records(40)
    oversized_record = '5,"runs' + "\naway" * 200 + '",b'
    raw_records = [
        '1,"a\nb"',
        'x,"a\nb",c',
        ',"a\r\n",c',
        '2,"a\nb"c,d',
        oversized_record,
        "6,good,again",
        '7,"never\nclosed',
    ]
    files = {
        "bad.csv": "\n".join(["ID,note,tag", *raw_records, ""]).encode(),
        "empty.csv": b"",
        "good.csv": "\ufeff".encode() + to_csv_bytes(rows, "\r\n"),
        "swapped.csv": b'\nid,tag,note\n1,"a\nb",c\nx,y\n',
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    with override_split_size(spark, split_bytes):
        audit_df = csv_records_sift(
            spark,
            tmp_path / "in",
            SCHEMA,
            tmp_path / "out",
            required=["id"],
            max_lines=150,
        )

    records, quarantine = (
        read_stored_rows(spark, tmp_path / "out", name)
        for name in ("records", "quarantine")
    )
    assert records == [
        ("bad.csv", 6, 211, 1, 6, "good", "again"),
        *expected_lineage_rows("good.csv", rows),
    ]
    assert quarantine == [
        ("bad.csv", 1, 2, 2, "field_count", "wrong number of fields", raw_records[0]),
        ("bad.csv", 2, 4, 2, "bad_number", "invalid id", raw_records[1]),
        ("bad.csv", 3, 6, 2, "missing_key", "missing id", raw_records[2]),
        ("bad.csv", 4, 8, 2, "bad_quote", "stray or unclosed quote", raw_records[3]),
        (
            "bad.csv",
            5,
            10,
            201,
            "too_long",
            "over 150 lines",
            '5,"runs' + "\naway" * 149,
        ),
        ("bad.csv", 7, 212, 2, "bad_quote", "stray or unclosed quote", raw_records[6]),
        ("swapped.csv", 0, 2, 4, "bad_header", "unexpected header", "id,tag,note"),
    ]
    expected = [
        *((*row[:4], "accepted", None) for row in records),
        *(row[:6] for row in quarantine),
    ]
    assert sorted(map(tuple, audit_df.collect())) == sorted(expected)


def test_validation_allows_field_names_that_collide_with_internal_columns(
    spark, tmp_path
):
    names = ["source", "texts", "reason", "fault", "fields", "record", "name", "a.b"]
    (tmp_path / "in.csv").write_text(
        f"{','.join(names)}\n{','.join(map(str, range(8)))}\n"
    )
    csv_records_sift(
        spark,
        tmp_path / "in.csv",
        ", ".join(f"`{name}` int" for name in names),
        tmp_path / "out",
    )
    assert read_stored_rows(spark, tmp_path / "out", "records") == [
        ("in.csv", 1, 2, 1, *range(8))
    ]
