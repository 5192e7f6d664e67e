"""Cutting a large table down to a set of keys before it is shuffled.

A semi-join sends every row of the large table over the network to find the few that are
wanted.  Here the wanted keys are hashed onto the bits of a table of words, at most ``WORDS``
of them however many keys there are, and that table goes to every task.  Rows whose bit isn't
set drop out while they are scanned.  Keys that share a bit let some other rows through, so a
join on the keys themselves has to follow; no wanted row is ever lost.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 21
_WORD, _BITS, _MARKED = "__word", "__bits", "__marked"


def _word(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).bitwiseAND(F.lit(WORDS - 1))


def _bit(keys: Sequence[str]) -> Column:
    """A long with one of its 64 bits set, chosen by other bits of the hash than the word."""
    place = F.shiftrightunsigned(F.xxhash64(*keys), 58).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def mark_likely(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the boolean ``name``: false only if no row of ``wanted`` has the row's ``keys``."""
    bits = wanted.groupBy(_word(keys).alias(_WORD)).agg(F.bit_or(_bit(keys)).alias(_BITS))
    marked = F.coalesce(F.col(_BITS).bitwiseAND(_bit(keys)) != 0, F.lit(False))
    return rows.withColumn(_WORD, _word(keys)).join(F.broadcast(bits), _WORD, "left") \
        .withColumn(name, marked).drop(_WORD, _BITS)


def keep_likely(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``wanted``, and a few others."""
    return mark_likely(rows, wanted, keys, _MARKED).where(_MARKED).drop(_MARKED)
