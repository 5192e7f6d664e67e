"""Append-only commit log for jobs that publish folders or run incrementally.

A job writes its data into a folder of its own that no reader looks at yet,
then appends one row to the log naming that folder.  Readers only see folders
named in the log, so a job that stops half-way leaves nothing visible, and a
rerun simply writes a new folder.  Nothing is ever deleted or overwritten, so
the log also survives lost executors and restarted drivers: each appended row
is its own file, committed by Spark's output committer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class CommitLog:
    """A Parquet table of commit records at ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema + ", seq bigint, committed_at timestamp"

    def entries(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, **fields) -> None:
        """Append one record, numbered one above the greatest number so far
        (order does not depend on the clocks of the machines that wrote)."""
        last = self.entries().agg(F.max("seq")).first()[0]
        record = {**fields, "seq": (last or 0) + 1,
                  "committed_at": _dt.datetime.now(_dt.timezone.utc)}
        df = self.spark.createDataFrame([record], self.schema).coalesce(1)
        df.write.mode("append").parquet(self.path)

    def latest(self, order_by: str = "seq") -> Row | None:
        """The entry with the greatest ``order_by`` value, or None."""
        rows = self.entries().orderBy(F.desc(order_by), F.desc("seq")).limit(1).collect()
        return rows[0] if rows else None
