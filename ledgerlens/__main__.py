"""Run a ledgerlens batch job: ``python -m ledgerlens JOB SOURCE OUT_DIR``.

With spark-submit, pass this file as the application:
``spark-submit ledgerlens/__main__.py labels /data/ledger /shared/out/labels``.

Jobs:

* ``labels`` - classify every address; writes the activity, label, class-count
  and statistics tables.
* ``daily``  - the daily volume report with its quarantine of bad days.
* ``graph``  - the payment graph, its reports and the 1 BTC subgraph.
* ``split``  - the export as ordered CSV files of at most 5,000,000 rows.
* ``ingest`` - raw export lines into typed transfers plus a quarantine.

``SOURCE`` is a folder of Parquet tables.  With ``--csv`` it is instead a
path or pattern of CSV export files with a header, for every job but
``ingest``.  ``--checkpoint-dir`` names a folder that all executors reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens.plans import files, jobs
from ledgerlens.sources.chunks import write_csv_chunks
from ledgerlens.sources.csv import csv_scan
from ledgerlens.sources.ledger import read_ledger, read_table

JOBS = ("labels", "daily", "graph", "split", "ingest")


def run(spark: SparkSession, job: str, source: str, out_dir: str, from_csv: bool = False) -> None:
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose one of {', '.join(JOBS)}")
    if job == "ingest":
        if from_csv:
            raise ValueError("ingest reads the export_lines table, not CSV files")
        files.run_ingest(spark, read_table(spark, source, "export_lines"), out_dir)
        return
    raw = csv_scan(spark, source) if from_csv else read_ledger(spark, source)
    if job == "labels":
        jobs.run_address_labels(spark, raw, out_dir)
    elif job == "daily":
        jobs.run_daily_volume(spark, raw, out_dir)
    elif job == "graph":
        jobs.run_payment_graph(spark, raw, out_dir)
    else:
        write_csv_chunks(raw, out_dir, order_by=raw.columns)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source", help="folder holding ledger_rows.parquet and friends, or CSV files")
    parser.add_argument("out_dir", help="new folder for the job's tables (must not exist)")
    parser.add_argument("--csv", action="store_true", help="read CSV export files instead of Parquet tables")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate data")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"ledgerlens-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    run(builder.getOrCreate(), args.job, args.source, args.out_dir, args.csv)


if __name__ == "__main__":
    main()
