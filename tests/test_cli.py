"""The command-line entry point runs each batch job into a new folder."""

from __future__ import annotations

import os

import pytest

from ledgerlens.__main__ import JOBS, run


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_its_tables(spark, sf001, tmp_path, job):
    out = str(tmp_path / job)
    run(spark, job, sf001, out)
    assert os.path.isdir(out) and os.listdir(out)


@pytest.mark.parametrize("job", ["labels", "daily", "graph", "split"])
def test_job_reads_csv_files(spark, tmp_path, job):
    # Made-up export files for the test; one row has no day.
    header = "DTime,inputs_input_pubkey_base58,outputs_output_pubkey_base58,outputs_output_satoshis\n"
    (tmp_path / "a.csv").write_text(f"{header}1/8/2018,p,q,5\n,p,q,6\n")
    (tmp_path / "b.csv").write_text(f"{header}1/8/2018,q,p,7\n")
    out = str(tmp_path / "out")
    run(spark, job, str(tmp_path / "*.csv"), out, from_csv=True)
    if job == "labels":
        assert spark.read.parquet(f"{out}/labels").count() == 2
    elif job == "daily":
        assert spark.read.parquet(f"{out}/report").first()["count"] == 2
        assert spark.read.parquet(f"{out}/quarantine").count() == 1
    elif job == "graph":
        assert spark.read.parquet(f"{out}/vertex_count").count() == 1
    else:
        assert spark.read.option("header", True).csv(out).count() == 3


def test_unknown_job_is_refused(spark, sf001, tmp_path):
    with pytest.raises(ValueError):
        run(spark, "nope", sf001, str(tmp_path / "x"))
