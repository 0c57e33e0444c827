"""Test the command-line interface. All data is synthetic."""

import json
from datetime import date

import pytest

from cardwarden import cli
from cardwarden.model import ACCOUNTS, CARDS, CLIENTS
from cardwarden.sources import inbox
from cardwarden.sources.export import read_text_export, read_workbook_export
from tests.support import parse_ts, to_multiset, run_sql_definition

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
AUDIT_VALUES = (parse_ts("2023-01-01"), None, None)
SOURCES = {
    "cards": (CARDS, ("card".ljust(20), "account", *AUDIT_VALUES)),
    "accounts": (ACCOUNTS, ("account", None, "client", *AUDIT_VALUES)),
    "clients": (
        CLIENTS,
        ("client", "A", "B", "C", None, "X1", date(2030, 1, 1), "+0", *AUDIT_VALUES),
    ),
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_run_rejects_out_of_order_day(awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="2024-03-08 must be run before 2024-03-09"):
        cli.main(
            [
                "run",
                f"--warehouse={tmp_path}",
                f"--data={awkward_dir}",
                "--day=2024-03-09",
            ]
        )


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    cli.main(["job"])
    assert "batch_reconciliation: Per day" in capsys.readouterr().out
    cli.main(
        [
            "job",
            "batch_reconciliation",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(output_df) == to_multiset(
        run_sql_definition(awkward_dir, "batch_reconciliation")
    )
