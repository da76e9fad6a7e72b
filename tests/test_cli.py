"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import pytest

from stratum.__main__ import find_job, main


def test_cli_runs_a_job(spark, data_dir, scratch):
    main(["revenue_by_store", f"{data_dir}/sf0.001", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["store_id", "store_name", "orders", "lines", "revenue"]


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
