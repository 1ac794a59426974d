"""The command line: job listing, one job, a failing gate."""

from __future__ import annotations

from hmis_analytics.__main__ import main


def test_list_and_run(spark, small_dir, scratch, capsys):
    assert main(["list"]) == 0
    assert "service_volumes" in [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert main(["run", "service_volumes", "--data-dir", small_dir, "--output-dir", scratch]) == 0
    assert spark.read.parquet(f"{scratch}/service_volumes").count() > 0
    assert main(["run", "no_such_job", "--data-dir", small_dir, "--output-dir", scratch]) == 1


def test_failed_gate_exits_with_two_and_publishes_no_fact(spark, small_dir, scratch):
    import os

    code = main(["build", "--data-dir", small_dir, "--output-dir", f"{scratch}/wh", "--max-quarantine-rate", "0"])
    assert code == 2
    assert os.path.exists(f"{scratch}/wh/quarantine/schema_violations")
    assert not os.path.exists(f"{scratch}/wh/fact_service_delivery")
    assert not os.path.exists(f"{scratch}/wh/service_volumes_by_healtharea_quarter")
