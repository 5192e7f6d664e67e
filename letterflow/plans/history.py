"""Letters sent per claim over time.

Letters go out in runs; each takes the requests after those of the last committed run, exports
their letters with a manifest and stores one numbered row per request that got a letter.  A
run counts once its record is in the log, so one that stops midway and is repeated counts
once, and a later export that replaces the files leaves the records of earlier ones alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from letterflow.operators.commits import CommitLog
from letterflow.operators.numbering import number_within
from letterflow.plans.letters import LetterExport, lookup, render

SENT_SCHEMA = ("ClaimNumber string, LetterNo bigint, RequestID bigint, LetterType string, "
               "Letters bigint, run bigint")


class LetterHistory:
    """Exports under ``<root>/letters``, what they sent under ``<root>/sent`` and their log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.export = LetterExport(spark, f"{self.root}/letters")
        self.log = CommitLog(spark, f"{self.root}/_commits", "folder string, sent string, run bigint, "
                             "high_water bigint, requests bigint, letters bigint")

    def run(self, requests: DataFrame, claims: DataFrame, vehicles: DataFrame, coverage_lines: DataFrame,
            templates: DataFrame, until: int | None = None) -> int:
        """Send the letters of all new requests, up to ``until`` if given; returns how many
        requests got one."""
        last = self.log.latest()
        new = requests if last is None else requests.where(F.col("RequestID") > last["high_water"])
        if until is not None:
            new = new.where(F.col("RequestID") <= until)
        mark = new.agg(F.max("RequestID")).first()[0]
        if mark is None:
            return 0
        new = new.where(F.col("RequestID") <= mark)
        rows = render(lookup(new, claims, vehicles, coverage_lines, restrict_coverage=True), templates)
        name, number = uuid.uuid4().hex, 1 if last is None else last["run"] + 1
        folder = self.export.write(rows, f"export-{name}", manifest=True)

        numbered = number_within(self.export.manifest(folder).where("Letters > 0"), "ClaimNumber", "RequestID", "LetterNo")
        earlier = self._sent().groupBy("ClaimNumber").agg(F.count(F.lit(1)).alias("earlier"))
        letter_no = F.col("LetterNo") + F.coalesce("earlier", F.lit(0))
        counts, sent = Observation("sent"), f"{self.root}/sent/run-{name}"
        (numbered.join(earlier, "ClaimNumber", "left").select(
            "ClaimNumber", letter_no.alias("LetterNo"), "RequestID", "LetterType", "Letters",
            F.lit(number).cast("long").alias("run"))
            .observe(counts, F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("Letters"), F.lit(0)).alias("letters"))
            .write.mode("errorifexists").parquet(sent))
        self.log.append(folder=folder, sent=sent, run=number, high_water=mark, **counts.get)
        return counts.get["requests"]

    def _sent(self) -> DataFrame:
        """Rows of all committed runs; the log has one small record for each."""
        folders = [r.sent for r in self.log.entries().select("sent").collect()]
        read = self.spark.read.schema(SENT_SCHEMA)
        return read.parquet(*folders) if folders else self.spark.createDataFrame([], SENT_SCHEMA)

    def letters(self) -> DataFrame:
        """One row per request that got a letter: its number among its claim's requests, its
        letters and when they were committed."""
        # Clocks of different machines may disagree; a later run is never dated before an earlier one.
        dated = self.log.entries().select("run", F.max("committed_at").over(Window.orderBy("run")).alias("ExportedAt"))
        return self._sent().join(dated, "run").select(
            "ClaimNumber", "LetterNo", "RequestID", "LetterType", "Letters", "ExportedAt")
