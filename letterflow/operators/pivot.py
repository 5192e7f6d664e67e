"""Conditional-MAX pivot: many typed rows per key into one row of columns.

``groupBy(keys).agg(max(when(type == code, value)))`` does the pivot in a single
hash aggregation with map-side partial aggregation, so a key holding a large
share of the rows is reduced on each mapper before the shuffle.  Spark's own
``pivot`` needs an extra pass to discover values and a second aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PivotColumn:
    """Output ``name`` = max of ``value`` over rows whose type equals ``code``."""
    name: str
    code: str
    value: str


# Coverage lines to the five amounts letters print.  Each maximum is taken on
# its own, so two BI lines may supply the per-person and per-accident limits;
# property damage takes Limit3.
COVERAGE_PIVOT: tuple[PivotColumn, ...] = (
    PivotColumn("BI_PerPerson", "BI", "Limit1"),
    PivotColumn("BI_PerAccident", "BI", "Limit2"),
    PivotColumn("PD_Limit", "PD", "Limit3"),
    PivotColumn("COMP_Ded", "COMP", "Deductible"),
    PivotColumn("COLL_Ded", "COLL", "Deductible"),
)


def conditional_max_pivot(df: DataFrame, keys: Sequence[str | Column], type_col: Column,
                          spec: Sequence[PivotColumn] = COVERAGE_PIVOT,
                          extra: Sequence[Column] = ()) -> DataFrame:
    """One row per distinct key (NULL keys form groups of their own).

    ``type_col`` is compared with each code by plain equality; pass a
    normalised column for a case-insensitive pivot.  ``extra`` aggregates are
    computed in the same pass."""
    aggs = [F.max(F.when(type_col == F.lit(p.code), F.col(p.value))).alias(p.name)
            for p in spec]
    return df.groupBy(*keys).agg(*aggs, *extra)
