"""Dealing a table's rows into tasks of equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_ROWS = 100_000
#: Up to so many parts, Spark writes rows straight to files; for more it gathers them in memory first.
MOST_DEALT = 200


def parts_of(rows: DataFrame) -> int:
    """How many parts of some ``PART_ROWS`` rows a stored table makes."""
    return rows.count() // PART_ROWS + 1


def dealt(rows: DataFrame) -> DataFrame:
    """The rows in parts of equal size, at most ``MOST_DEALT``, each row placed by all its values.

    A task that reads a compressed file may get tens of millions of rows, and an aggregation
    that finds few of them alike keeps them all in memory.  A key with very many rows is
    spread over the parts, so it is still reduced in each of them before it is shuffled."""
    return rows.repartition(min(parts_of(rows), MOST_DEALT), *rows.columns)
