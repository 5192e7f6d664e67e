"""Left joins that do not pile rows with NULL keys into one task.

Under hash partitioning every row whose join key is NULL lands in the same
shuffle partition.  In the letter datasets a quarter of the claim rows have no
vehicle and so a NULL VIN; at scale that single partition would hold a quarter
of the data.  NULL keys can never match, so such rows get a non-zero ``salt``
taken from a hash of their own values while every right-hand row has salt 0:
the rows spread over all partitions and the join result is unchanged.  The
salt is deterministic, so a recomputed task after an executor loss sends each
row to the same place.

Keys and salt form one struct column.  A separate salt column equal to a
literal 0 on the right would be turned by the optimizer into a filter after
the join and stop being a shuffle key.  A row with a NULL key has a non-zero
salt, so its struct never equals a right-hand struct, whose salt is 0.

``left_key`` and ``right_key`` build the two struct keys for callers that join
themselves (the coverage join adds the right key to the pivot's output).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__null_salt"
KEY = "__join_key"


def _named(cols: Sequence[Column | str], names: Sequence[str]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(cols, names)]


def left_key(cols: Sequence[Column | str], names: Sequence[str],
             spread_by: Sequence[str | Column], unmatchable: Column | None = None) -> Column:
    """Struct join key of the preserved side: the key values and a salt that is
    0 when all keys are present and the row may match, else a hash of
    ``spread_by`` (never 0)."""
    no_match = F.lit(False)
    for c in cols:
        no_match = no_match | (F.col(c) if isinstance(c, str) else c).isNull()
    if unmatchable is not None:
        no_match = no_match | F.coalesce(unmatchable, F.lit(True))
    h = F.xxhash64(*spread_by)
    salt = F.when(no_match, F.when(h == 0, F.lit(1).cast("long")).otherwise(h)) \
        .otherwise(F.lit(0).cast("long"))
    return F.struct(*_named(cols, names), salt.alias(SALT))


def right_key(cols: Sequence[Column | str], names: Sequence[str]) -> Column:
    """Struct join key of the looked-up side: the key values and salt 0."""
    return F.struct(*_named(cols, names), F.lit(0).cast("long").alias(SALT))


def left_join_spread_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str],
                           spread_by: Sequence[str | Column],
                           unmatchable: Column | None = None) -> DataFrame:
    """``left LEFT JOIN right USING (keys)`` with NULL-key rows spread out.

    ``spread_by`` names left columns whose hash spreads the unmatched rows.
    ``unmatchable`` optionally marks further left rows that must not match
    (they are treated like NULL-key rows).  The result has the left's key
    columns and the right's other columns."""
    l = left.withColumn(KEY, left_key(list(keys), list(keys), spread_by, unmatchable))
    r = right.withColumn(KEY, right_key(list(keys), list(keys))).drop(*keys)
    return l.join(r, KEY, "left").drop(KEY)
