"""The command line runs a report and a folder load inside the current session."""

import os

from tripstar.__main__ import main


def test_report_and_load(spark, data_root, scratch_dir, capsys):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "daily")
    assert main(["report", "daily_zone_pickups", "--tables", base, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    paths = [os.path.join(scratch_dir, x) for x in ("facts", "ledger", "log")]
    args = ["load", "--landing", os.path.join(base, "yellow_trips.parquet"), "--facts", paths[0], "--ledger", paths[1],
            "--error-log", paths[2]]
    assert main(args) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    files = spark.read.parquet(os.path.join(base, "yellow_trips.parquet")).select("source_file").distinct().count()
    assert len(printed) == files and printed[0].split("\t")[1] == "batch 1"
