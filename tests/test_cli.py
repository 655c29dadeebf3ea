from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scorekit import cli
from scorekit.plans.comparison import PreparationConfig


def test_job_writes_outputs_and_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "csv_ingest",
            "--data",
            tiny_dir,
            "--out",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    accepted = pq.read_table(tmp_path / "out" / "applications.parquet")
    assert accepted.num_rows and pq.read_table(tmp_path / "rows").equals(accepted)


def test_delivery_merge_is_idempotent(spark, tiny_dir, tmp_path):
    command = [
        "merge_payment_delivery",
        "--data",
        tiny_dir,
        "--delivery",
        "june",
        "--out",
        f"{tmp_path}/out",
    ]
    cli.main(command)
    cli.main([*command, "--result", f"{tmp_path}/rows"])
    n_payments = pq.read_metadata(f"{tiny_dir}/installments_payments.parquet").num_rows
    assert sum(pq.read_table(tmp_path / "rows")["n_rows"].to_pylist()) == n_payments


def test_report_is_printed_to_stdout(spark, tiny_dir, capsys):
    cli.main(["label_balance", "--data", tiny_dir])
    assert "imbalance_ratio" in capsys.readouterr().out


def test_missing_required_argument_is_reported(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_with_model", "--data", "somewhere"])
    assert "--model" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in cli.find_jobs()
        if f"`{name}`" not in readme or name not in help_text
    ] == []
