"""Folders that jobs have left behind and no reader needs any more.

Exports, refreshes, incremental tables and streams write every result into a new folder and
name it in a commit log; nothing is deleted by them.  :func:`superseded` finds the folders of a
store that its log no longer leads to, so that a retention job can delete them: those that a
later run replaced, and those of runs that stopped before they committed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterflow.operators.commits import CommitLog
from letterflow.plans.history import LetterHistory
from letterflow.plans.incremental import IncrementalAcknowledgments, IncrementalLetters
from letterflow.plans.letters import LetterExport
from letterflow.plans.sync import GuardedRefresh
from letterflow.streaming.sinks import UpdateSink

Store = LetterExport | LetterHistory | GuardedRefresh | IncrementalAcknowledgments | IncrementalLetters | UpdateSink

SUPERSEDED = "Folder string, State string, Files bigint, Bytes bigint, LastWritten timestamp"


def _layout(store: Store) -> tuple[str, CommitLog, int, list[str]]:
    """Where a store keeps its folders, its log, how deep they lie and which are in use."""
    if isinstance(store, LetterHistory):
        store = store.export  # what was sent stays; only the files are replaced
    if isinstance(store, LetterExport):
        last = store.log.latest()
        return store.root, store.log, 1, [last["folder"]] if last else []
    if isinstance(store, GuardedRefresh):
        # The last stage is either waiting to be published or what the target holds.
        last = store.log.latest()
        return store.state_dir, store.log, 1, [last["stage"]] if last and last["event"] != "discarded" else []
    if isinstance(store, UpdateSink):
        return store.root, store.log, 2, store.committed_folders()
    return store.runs.root, store.runs.log, 2, store.runs.committed_folders()


def _path(text: str) -> str:
    return re.sub(r"^\w+:(//[^/]*)?", "", text)


def superseded(spark: SparkSession, store: Store) -> DataFrame:
    """The folders of ``store`` that can be deleted, with their size.

    ``State`` is ``replaced`` for folders that were committed once and ``unfinished`` for those
    that never were.  A folder that no commit has followed may belong to a run that is still
    writing, so it is never listed; neither is one in use.  Only names and sizes are read."""
    root, log, depth, used = _layout(store)
    committed = log.entries()
    last = committed.agg(F.max("committed_at")).first()[0]
    if last is None:
        return spark.createDataFrame([], SUPERSEDED)
    named = {_path(r[0]) for r in committed.select([c for c in ("folder", "stage") if c in committed.columns]).collect()}
    base = _path(root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root) \
        .select("path", "length", "modificationTime")
    below = F.split(F.substring_index("path", f"{base}/", -1), "/")
    folders = files.where(F.size(below) > depth).groupBy(
        F.concat(F.lit(f"{base}/"), F.array_join(F.slice(below, 1, depth), "/")).alias("name")).agg(
        F.count(F.lit(1)).alias("Files"), F.sum("length").alias("Bytes"), F.max("modificationTime").alias("LastWritten"))
    known = spark.createDataFrame([(n, n in {_path(u) for u in used}) for n in named], "name string, used boolean")
    scheme = root[:len(root) - len(base)]
    return folders.join(known, "name", "left").where(
        "not coalesce(used, false)").where(F.col("used").isNotNull() | (F.col("LastWritten") < F.lit(last))).select(
        F.concat(F.lit(scheme), "name").alias("Folder"),
        F.when(F.col("used").isNull(), "unfinished").otherwise("replaced").alias("State"), "Files", "Bytes", "LastWritten")
