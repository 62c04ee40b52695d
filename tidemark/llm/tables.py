"""Intermediate tables of the corpus jobs, in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for one run of a job.

    A saved table cuts the plan: whatever reads it survives the loss of the
    executors that computed it, and nothing before it runs again.
    """

    def __init__(self, df: DataFrame, label: str):
        self.spark = df.sparkSession
        self.path = work_dir(self.spark, label)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write the rows to a new table of this folder and read it back.

        Spark removes the shuffle files of the write as soon as it is complete.
        """
        self.count += 1
        path = f"{self.path}/{self.count:03d}"
        schema = df.schema
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(schema).parquet(path)
