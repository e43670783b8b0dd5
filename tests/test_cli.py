"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import sample_dir, utc
from tillhouse import cli


def test_job_parameters_are_parsed_as_typed_options():
    parser = cli.build_parser()
    options = [
        "--start",
        "none",
        "--until",
        "2026-01-31",
        "--dry-run",
        "--slot-minutes",
        "15",
    ]
    args = parser.parse_args(["nightly_inventory_reconciliation", "tables", *options])
    assert (args.start, args.until, args.dry_run, args.slot_minutes) == (
        None,
        date(2026, 1, 31),
        True,
        15,
    )
    assert args.mode == "overwrite"
    assert parser.parse_args(
        ["alert_counts", "tables", "--as-of", "2026-09-01T06:00"]
    ).as_of == utc("2026-09-01 06:00")
    with pytest.raises(SystemExit):
        parser.parse_args(["stockout_risk", "tables", "--hours", "soon"])


def test_save_as_writes_result_to_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "tool_share",
            sample_dir("sf0.001"),
            "--n",
            "2",
            "--save-as",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
