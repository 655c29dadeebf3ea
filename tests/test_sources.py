from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from scorekit.sources.csv_lines import RecordLayout, infer_columns
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_table, load_tables
from scorekit.sources.text_files import numbered_lines, read_lines
from tests.support import assert_same_rows, column, make_df, session_settings

# Synthetic test data: strings that a naive CSV writer or reader would alter.
EDGE_CASE_TEXTS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "#hash",
    "工房😀",
    "na",
    "\t",
]


@pytest.mark.parametrize("line_breaks", [[], ["two\nlines", "\n", "a\r\nb", "c\rd"]])
@pytest.mark.parametrize("declared", [True, False])
def test_csv_round_trip_preserves_rows(spark, tmp_path, line_breaks, declared):
    texts = [*EDGE_CASE_TEXTS, *line_breaks, None]
    rows = [
        (2**62 + i, text, 0.1 * i + 1e-300, datetime(2024, 3, 31, 2, 30, 0, i))
        for i, text in enumerate(texts)
    ]
    schema = "id bigint, text string, x double, at timestamp_ntz"
    original_df = spark.createDataFrame([*rows, rows[0], (None,) * 4], schema)
    Outputs(spark, tmp_path, "test").csv("things", original_df)
    schemas = {"things": original_df.schema} if declared else None
    assert_same_rows(
        load_tables(spark, tmp_path, ["things"], schemas)["things"], original_df
    )


def test_loads_external_csv_by_name_and_parses_null_tokens(spark, tmp_path):
    lines = [
        "ID,AMOUNT,KIND,CODE,BLANK",
        "1,NA,n/a,7,",
        '2,1e3,"null",7k,NULL',
        "3,4,None,8,nan",
    ]
    (tmp_path / "POS_CASH.csv").write_bytes("\r\n".join(lines).encode())
    df = load_table(spark, tmp_path, "pos_cash")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert column(df, "amount") == [None, 1000, 4]
    assert column(df, "kind") == [None, None, "None"]


def test_schema_inference_shares_types_across_tables_with_same_layout(spark, tmp_path):
    files = {
        "old": "id,code,kind,n\n1,x,a,2",
        "new": "code,kind,n\n007,,",
        "other": "code,size\n7,1",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    tables = load_tables(spark, tmp_path, list(files))
    assert tables["new"].dtypes == [
        ("code", "string"),
        ("kind", "string"),
        ("n", "bigint"),
    ]
    assert tables["new"].first().code == "007" and tables["other"].first().code == 7


@pytest.mark.parametrize("field", ['"a,b"', '5" pipe', '"say ""hi"", twice"'])
def test_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path, field):
    (tmp_path / "big.csv").write_text(
        "id,text\n" + "".join(f"{i},{field}\n" for i in range(1000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = load_table(spark, tmp_path, "big")
        assert df.rdd.getNumPartitions() > 1
        assert column(df, "id") == list(range(1000))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"zeile ä\r{line_no}" for line_no in range(1, 501)
    ]
    line_endings = {"a+b 100%.csv": "\n", "工房.txt": "\r\n"}
    for name, line_ending in line_endings.items():
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark.read, tmp_path)
        assert lines_df.rdd.getNumPartitions() > 10
        with numbered_lines(lines_df) as numbered_df:
            actual = sorted(numbered_df.collect())
    assert actual == [
        (name, *line) for name in line_endings for line in enumerate(lines, start=1)
    ]


def test_load_tables_error_lists_missing_tables(spark, tmp_path):
    (tmp_path / "here.csv").write_text("id\n1\n")
    with pytest.raises(FileNotFoundError, match="gone, lost"):
        load_tables(spark, tmp_path, ["gone", "here", "lost"])


def test_outputs_never_overwrite_existing_table(spark, tmp_path):
    outputs = Outputs(spark, tmp_path, "test")
    written_df = outputs.table("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        outputs.table("numbers", spark.range(5))
    with pytest.raises(FileExistsError, match="new or empty"):
        Outputs(spark, tmp_path, "test")
    assert written_df.count() == 3


def make_lines_df(spark, lines):
    line_numbers = range(1, len(lines) + 1)
    return make_df(
        spark,
        line_id=line_numbers,
        file_name=["f"] * len(lines),
        line_no=line_numbers,
        line_text=lines,
    )


def test_each_line_is_skipped_accepted_or_rejected_with_first_error(spark):
    layout = RecordLayout(
        StructType.fromDDL("id int, name string, x double"), required=["id"]
    )
    # Synthetic test data: malformed lines mapped to their expected rejection reasons.
    expected_errors = {
        '1,"open,2': "stray or unclosed quote",
        "1,a": "wrong number of fields",
        "1.0,a,2": "invalid id",
        "1,a,120k": "invalid x",
        "NA,a,2k": "missing id",
    }
    parsed_df = layout.parse(
        make_lines_df(
            spark, ["id,name,x", "", None, '7," a,""b""",N/A', *expected_errors]
        )
    )
    assert layout.accepted(parsed_df).collect() == [(4, 7, ' a,"b"', None)]
    assert (
        dict(layout.rejected(parsed_df).select("line_text", "reason").collect())
        == expected_errors
    )
    assert layout.account(parsed_df).collect() == [("f", 3, 5, 1, 1)]


def test_infer_columns_uses_names_from_first_header(spark):
    lines_df = make_lines_df(
        spark,
        ['id,"a,b"', "1,2.5,x", "2,NA,3", "9223372036854775808,1,2024-01-01 00:00:00"],
    )
    assert sorted(infer_columns(lines_df, width=3).collect()) == [
        (1, "id", "double", 0, 2, 1, 0),
        (2, "a,b", "double", 1, 1, 1, 0),
        (3, None, "string", 0, 1, 0, 2),
    ]
