"""Numbering rows within groups that may hold a large share of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: str, name: str, ranges: int = 200) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, 3, ... by ascending ``order``, a distinct number per row.

    A window over a group would sort it in one task.  Here the rows are cut into ranges of
    ``order``, numbered within group and range, and moved up by the group's rows in the
    ranges before, so no task sorts more than a few hundredths of the table."""
    cuts = rows.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)])).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col(order))) if cuts else F.lit(0)
    cut = rows.withColumn("__range", part)
    own = Window.partitionBy(group, "__range").orderBy(order)
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n")) \
        .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    same = cut[group].eqNullSafe(before[group]) & (cut["__range"] == before["__range"])
    return cut.withColumn(name, F.row_number().over(own)).alias("rows").join(before, same).select(
        *[f"rows.{c}" for c in rows.columns], (F.col(f"rows.{name}") + F.col("__before")).alias(name))
