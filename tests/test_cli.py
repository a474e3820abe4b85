"""The command line runs jobs and reports against a data folder."""

from __future__ import annotations

from claimflow.__main__ import main
from claimflow.session import new_work_dir


def test_report_and_publish(spark, sf0001):
    out = new_work_dir(spark, "t-cli-report")
    assert main(["report", "reject_reason_summary", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    published = new_work_dir(spark, "t-cli-publish")
    assert main(["publish", "--data", sf0001, "--out", published, "--run-ts", "2025-01-01 00:00:00"]) == 0
    assert spark.read.json(published).count() > 0


def test_publish_refuses_repeated_contract_keys(spark, odd):
    assert main(["publish", "--data", odd, "--out", new_work_dir(spark, "t-cli-odd")]) == 1


def test_load_then_replay(spark, sf0001, capsys):
    store, log = new_work_dir(spark, "t-cli-store"), new_work_dir(spark, "t-cli-log")
    args = ["load", "--data", sf0001, "--store", store, "--log", log, "--run-ts", "2025-01-01 00:00:00"]
    assert main(args) == 0
    first = capsys.readouterr().out
    assert main(args) == 0
    again = capsys.readouterr().out
    assert "appended 0 " not in first and "appended 0 " in again
