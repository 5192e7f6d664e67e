"""First-failing-rule validation and the accepted/quarantine split.

A validation is an ordered list of ``(reason, failed_condition)``.  Each row
gets the reason of the first rule it fails, or NULL when it passes all.  The
rules become one ``CASE`` expression evaluated in the scan's codegen stage.

``write_split`` writes accepted and quarantined rows in one pass over the data:
a single write partitioned by outcome produces ``<dir>/outcome=accepted`` and
``<dir>/outcome=quarantined``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule whose condition is true, else NULL.

    A rule whose condition evaluates to NULL does not fire."""
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def write_split(validated: DataFrame, out_dir: str, reason_col: str = "Reason",
                fmt: str = "parquet") -> tuple[str, str]:
    """Write accepted and quarantined rows under ``out_dir`` in a single job.

    Returns the paths of the accepted and the quarantine table.  The folder
    must be new; the job fails rather than overwrite existing data."""
    outcome = F.when(F.col(reason_col).isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    (validated.withColumn("outcome", outcome)
        .write.mode("errorifexists").partitionBy("outcome").format(fmt).save(out_dir))
    return f"{out_dir}/outcome=accepted", f"{out_dir}/outcome=quarantined"
