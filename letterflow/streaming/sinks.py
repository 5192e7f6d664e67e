"""Exactly-once sink for micro-batch outputs written through ``foreachBatch``.

Spark's file sink is exactly-once, but only for append mode.  Running
aggregations emit *updated* rows each micro-batch, and per-batch partial
results are merged on read, so ``UpdateSink`` writes every micro-batch into a
folder of its own and then records ``(batch_id, folder)`` in a commit log.  A micro-batch replayed after a
restart writes a new folder and a second record with the same ``batch_id``;
readers keep one folder per ``batch_id``, so replays never double-count.
``compact`` merges the committed batches into one snapshot folder so that a
long-running stream does not leave readers with one small folder per
micro-batch.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letterflow.operators.commits import CommitLog


class UpdateSink:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log = CommitLog(spark, f"{self.root}/_commits",
                             "batch_id bigint, folder string, kind string")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/batches/batch-{batch_id}-{uuid.uuid4().hex}"
        batch.withColumn("__batch", F.lit(batch_id).cast("long")) \
            .write.mode("errorifexists").parquet(folder)
        self.log.append(batch_id=batch_id, folder=folder, kind="batch")

    def _folders(self) -> tuple[list[str], int | None]:
        """Folders to read: the latest snapshot, then one folder per later
        micro-batch (the first committed, should a batch have been replayed)."""
        entries = self.log.entries()
        snap = entries.where(F.col("kind") == "snapshot").orderBy(F.desc("batch_id"),
                                                                  F.desc("seq")).limit(1).collect()
        upto = snap[0]["batch_id"] if snap else None
        batches = entries.where(F.col("kind") == "batch")
        if upto is not None:
            batches = batches.where(F.col("batch_id") > upto)
        first = F.row_number().over(Window.partitionBy("batch_id").orderBy("seq"))
        rows = batches.withColumn("__n", first).where(F.col("__n") == 1) \
            .select("folder", "batch_id").collect()
        folders = ([snap[0]["folder"]] if snap else []) + [r["folder"] for r in rows]
        last = max([r["batch_id"] for r in rows] + ([upto] if upto is not None else []),
                   default=None)
        return folders, last

    def updates(self) -> DataFrame:
        """All committed updates with ``__batch``; a snapshot's rows carry the
        last batch it covers."""
        folders, _ = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema + ", __batch bigint")
        return self.spark.read.schema(self.schema + ", __batch bigint").parquet(*folders)

    def committed_folders(self) -> list[str]:
        """The folders that readers open."""
        return self._folders()[0]

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> int | None:
        """Merge everything committed so far into one snapshot folder.

        ``merge`` turns the updates into rows of the sink's schema that, read
        in place of those updates, give the same result.  Later micro-batches
        keep landing beside the snapshot.  Returns the last batch covered."""
        folders, last = self._folders()
        if last is None:
            return None
        merged = merge(self.spark.read.schema(self.schema + ", __batch bigint").parquet(*folders))
        folder = f"{self.root}/snapshots/upto-{last}-{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schema).columns
        merged.withColumn("__batch", F.lit(last).cast("long")).select(*columns, "__batch") \
            .write.mode("errorifexists").parquet(folder)
        self.log.append(batch_id=last, folder=folder, kind="snapshot")
        return last
