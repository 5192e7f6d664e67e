"""Incremental forms of the acknowledgment dataset and of letter rendering.

Both keep a stored table current by processing only what arrived since the
last completed run; vehicles and coverage lines are cut down to the new claims'
keys before the joins and the pivot.  Each run writes its rows into a folder of its own and
then appends one commit record naming that folder together with the run's
high-water mark (the greatest ``ReportedAt`` or ``RequestID`` it processed).
Readers only see committed folders, so a run that stops half-way changes
nothing, and a rerun starts again from the last committed mark: no row is lost
or stored twice, and nothing is overwritten or deleted.  ``compact`` folds the
committed runs into one snapshot folder so that readers of a long-lived table
do not open one folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from letterflow.operators.commits import CommitLog
from letterflow.operators.likely import mark_likely
from letterflow.plans.datasets import ACK_COLUMNS, acknowledgment_dataset, restrict_to_claims
from letterflow.plans.letters import RENDER_COLUMNS, RENDER_SCHEMA, lookup, render

ACK_SCHEMA = ("ClaimNumber string, PolicyNumber string, InsuredName string, LossDate date, "
              "Vehicle string, BI_PerPerson bigint, BI_PerAccident bigint, PD_Limit bigint, "
              "COMP_Ded bigint, COLL_Ded bigint")


class _RunLog:
    def __init__(self, spark: SparkSession, root: str, mark_type: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits",
                             f"folder string, run bigint, high_water {mark_type}, rows bigint, "
                             "kind string")

    def last(self):
        return self.log.latest("run")

    def new_folder(self) -> str:
        return f"{self.root}/runs/run-{uuid.uuid4().hex}"

    def committed_folders(self) -> list[str]:
        """The latest snapshot's folder, then the folders of the runs after it:
        one small record per run or snapshot."""
        entries = self.log.entries()
        snap = entries.where(F.col("kind") == "snapshot") \
            .orderBy(F.desc("run"), F.desc("seq")).limit(1).collect()
        runs = entries.where(F.col("kind") == "run")
        if snap:
            runs = runs.where(F.col("run") > snap[0]["run"])
        return ([snap[0]["folder"]] if snap else []) + \
            [r["folder"] for r in runs.select("folder").distinct().collect()]

    def write_run(self, rows: DataFrame, mark, run: int, kind: str = "run") -> int:
        folder = self.new_folder() if kind == "run" else \
            f"{self.root}/snapshots/upto-{run}-{uuid.uuid4().hex}"
        obs = Observation(f"{kind}-{run}")
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .parquet(folder)
        n = int(obs.get["rows"])
        self.log.append(folder=folder, run=run, high_water=mark, rows=n, kind=kind)
        return n

    def compact(self, current: DataFrame) -> int:
        """Store ``current`` (the table as readers see it) as one snapshot that
        replaces every committed run for readers; returns its rows."""
        last = self.last()
        if last is None:
            return 0
        return self.write_run(current, last["high_water"], int(last["run"]), kind="snapshot")


class IncrementalAcknowledgments:
    """Acknowledgment rows kept current per claim number.

    A run takes the claims reported after the stored high-water mark (and, if
    given, no later than ``until``), builds their acknowledgment rows and
    commits them.  Reading keeps, for every claim number, only the rows of
    the latest run that produced it, so a claim processed again replaces its
    earlier rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = _RunLog(spark, root, "timestamp_ntz")

    def high_water(self):
        last = self.runs.last()
        return None if last is None else last["high_water"]

    def run(self, claims: DataFrame, vehicles: DataFrame, coverage_lines: DataFrame,
            until=None) -> int:
        last = self.runs.last()
        new = claims
        if last is not None:
            new = new.where(F.col("ReportedAt") > F.lit(last["high_water"]))
        if until is not None:
            new = new.where(F.col("ReportedAt") <= F.lit(until))
        mark = new.agg(F.max("ReportedAt")).first()[0]
        if mark is None:
            return 0
        new = new.where(F.col("ReportedAt") <= F.lit(mark))
        run = 1 if last is None else int(last["run"]) + 1
        vehicles, coverage_lines = restrict_to_claims(new, vehicles, coverage_lines)
        rows = acknowledgment_dataset(new, vehicles, coverage_lines) \
            .withColumn("__run", F.lit(run).cast("long"))
        return self.runs.write_run(rows, mark, run)

    def current(self) -> DataFrame:
        folders = self.runs.committed_folders()
        if not folders:
            return self.spark.createDataFrame([], ACK_SCHEMA)
        rows = self.spark.read.schema(ACK_SCHEMA + ", __run bigint").parquet(*folders)
        # Few claims are processed again.  Only their rows are looked up among the latest runs,
        # in a join, which keeps a claim with very many rows splittable, unlike a window.
        again = rows.groupBy("ClaimNumber").agg(F.min("__run").alias("first"), F.max("__run").alias("__run")) \
            .where("first < __run").drop("first")
        marked = mark_likely(rows.where("ClaimNumber is not null"), again, ["ClaimNumber"], "__again")
        older = marked.where("__again").alias("r").join(
            again.alias("a"), (F.col("r.ClaimNumber") == F.col("a.ClaimNumber")) & (F.col("r.__run") < F.col("a.__run")),
            "left_anti")
        return marked.where("not __again").unionByName(older).select(*ACK_COLUMNS)

    def compact(self) -> int:
        """Fold all committed runs into one snapshot (rows keep the latest run
        number, so later runs still replace their claims)."""
        last = self.runs.last()
        if last is None:
            return 0
        rows = self.current().withColumn("__run", F.lit(int(last["run"])).cast("long"))
        return self.runs.compact(rows)


class IncrementalLetters:
    """Rendered letters appended per run for requests not yet processed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = _RunLog(spark, root, "bigint")

    def run(self, requests: DataFrame, claims: DataFrame, vehicles: DataFrame,
            coverage_lines: DataFrame, templates: DataFrame, until: int | None = None) -> int:
        last = self.runs.last()
        new = requests
        if last is not None:
            new = new.where(F.col("RequestID") > F.lit(last["high_water"]))
        if until is not None:
            new = new.where(F.col("RequestID") <= F.lit(until))
        mark = new.agg(F.max("RequestID")).first()[0]
        if mark is None:
            return 0
        new = new.where(F.col("RequestID") <= F.lit(mark))
        run = 1 if last is None else int(last["run"]) + 1
        rows = render(lookup(new, claims, vehicles, coverage_lines,
                             restrict_coverage=True), templates)
        return self.runs.write_run(rows, mark, run)

    def current(self) -> DataFrame:
        folders = self.runs.committed_folders()
        if not folders:
            return self.spark.createDataFrame([], RENDER_SCHEMA)
        return self.spark.read.schema(RENDER_SCHEMA).parquet(*folders).select(*RENDER_COLUMNS)

    def compact(self) -> int:
        """Fold all committed runs into one snapshot."""
        return self.runs.compact(self.current())
