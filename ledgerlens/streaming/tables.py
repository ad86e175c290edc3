"""A table on shared storage that grows by steps, each counted once.

A step writes its rows into a folder of its own and then adds one file to
``commits``.  Spark moves a step's files into place one by one, so after a
crash a folder may hold only some of them; without its commit it is never
read, and the step is written again elsewhere.  A commit is a single file and
so appears whole or not at all.  One writer adds to a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "batch string, number long, attempt string, whole boolean"


class StepTable:
    """Rows under ``path/PART/number=N/attempt=A``, valid once ``path/commits`` names them.

    A commit lists the input batches that its step covers.  A ``whole`` step
    holds the latest row of every key, so ``latest`` needs no earlier step.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """``(batch, number, attempt, whole)``: one row per batch and step."""
        return self._stored("commits", _COMMITS)

    def add(self, number: int, batches: DataFrame, whole: bool = False, **parts: DataFrame) -> None:
        """Write step ``number``, which covers ``batches(batch)``, and commit it."""
        attempt = f"a{uuid.uuid4().hex}"
        for part, rows in parts.items():
            rows.write.parquet(f"{self.path}/{part}/number={number}/attempt={attempt}")
        (batches.select(F.col("batch").cast("string"), F.lit(number).cast("long").alias("number"),
                        F.lit(attempt).alias("attempt"), F.lit(whole).alias("whole"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/commits"))

    def read(self, schema: str, part: str = "rows", since: int = 0) -> DataFrame:
        """Rows of ``part`` in all committed steps from ``since`` on, with their step's ``number``."""
        valid = self.commits().where(F.col("number") >= since).select("number", "attempt").distinct()
        return (self._stored(part, f"{schema}, number long, attempt string")
                .join(valid, ["number", "attempt"], "left_semi").drop("attempt"))

    def latest(self, schema: str, key: str) -> DataFrame:
        """The last row of each key: by step, then by ``place`` within it."""
        return latest_rows(self.since_whole(f"{schema}, place long"), key)

    def since_whole(self, schema: str) -> DataFrame:
        """The rows from the last ``whole`` step on, which hold the latest row of every key."""
        whole = self.commits().where("whole").agg(F.max("number")).first()[0]
        return self.read(schema, since=whole or 0)


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """The row of each key with the greatest ``(number, place)``, without those two columns."""
    values = [c for c in rows.columns if c not in (key, "number", "place")]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*values), F.struct("number", "place")).alias("row"))
            .select(key, "row.*"))
