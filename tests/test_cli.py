"""The command-line runner."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from feedlens import runs
from feedlens.__main__ import jobs, main
from feedlens.sources.summary_table import create_summary_table, read_summary


def test_every_job_is_offered():
    offered = jobs()
    assert {"segment_summary", "weekly_user_flow", "daily_segment_load", "crawl_frontier"} <= set(offered)
    assert not {"default_as_of", "history_span", "log_span"} & set(offered)


def test_runs_a_job_and_writes_parquet(spark, sf001, scratch):
    out = f"{scratch}/flow"
    assert main(["weekly_user_flow", sf001, "--as-of", "2024-04-17", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_rejects_parameters_a_job_does_not_take(sf001):
    with pytest.raises(SystemExit):
        main(["daily_active_users", sf001, "--as-of", "2024-04-17"])


def test_daily_runs_fill_one_lasting_table(spark, sf001, scratch):
    """Several days loaded by separate processes, in two orders."""
    def load(order: str, days: list[str]) -> None:
        for day in days:
            command = [
                sys.executable, "-m", "feedlens", "daily_segment_load", sf001, "--as-of", day, "--table", "daily", "--location", f"{scratch}/{order}",
            ]
            settings = f"--conf spark.checkpoint.dir={scratch}/shared --conf spark.ui.enabled=false --conf spark.sql.warehouse.dir={scratch}/{order}-{day} pyspark-shell"
            subprocess.run(command, check=True, capture_output=True, timeout=300, env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"--master local[2] {settings}"})

    days = ["2024-04-16", "2024-04-17"]
    with ThreadPoolExecutor() as pool:
        list(pool.map(load, ["forward", "back"], [days, days[::-1]]))
    want = sorted(map(tuple, runs.segment_summary(spark, sf001, days[0]).unionByName(runs.segment_summary(spark, sf001, days[1])).collect()))
    for order in ("forward", "back"):
        create_summary_table(spark, f"read_{order}", f"{scratch}/{order}")
        assert sorted(map(tuple, read_summary(spark, f"read_{order}").collect())) == want
