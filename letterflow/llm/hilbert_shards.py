"""Shards cut from a Hilbert curve through the documents' metadata.

Several metadata columns are quantised into equally filled buckets, and the buckets'
place on a Hilbert curve orders the rows.  Neighbours on the curve are alike in every
dimension, so a file cut from it has narrow minima and maxima in all of them, and a
reader that filters on any one skips most files.

The order is cut into runs whose row counts differ by one at most.  Ranks are made
without a global sort: rows are counted by curve cell, cells that hold more than a
ten-thousandth of the rows are split by a hash, and the running total over these few
counts gives each piece its first rank.  A source or a group of copies with a third of
all rows is thus ranked in thousands of pieces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterflow.llm.expressions import given

#: Pieces that a cell with all rows is split into.
PIECES = 10_000


def curve_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell, given its ``bits``-bit coordinates."""
    n = len(cells)
    number = lambda x: F.lit(x).cast("long")
    xor = lambda a, b: a.bitwiseXOR(b)
    has = lambda x, q: x.bitwiseAND(q) != 0
    levels = [1 << b for b in range(bits - 1, 0, -1)]

    def turn(axes: Column, step: Column) -> Column:
        """Undo the rotation of one level along one axis."""
        first, own, low = F.get(axes, F.lit(0)), F.get(axes, step["axis"]), step["level"] - 1
        swap = xor(first, own).bitwiseAND(low)
        return F.transform(axes, lambda x, k: F.when(
            k == 0, xor(first, F.when(has(own, step["level"]), low).otherwise(swap))).when(
            (k == step["axis"]) & ~has(own, step["level"]), xor(x, swap)).otherwise(x))

    def gray(axes: Column) -> Column:
        summed = F.transform(axes, lambda _, k: F.aggregate(F.slice(axes, F.lit(1), k + 1), number(0), xor))
        return given(summed, lambda s: given(
            reduce(xor, [F.when(has(F.get(s, F.lit(n - 1)), number(q)), number(q - 1)).otherwise(number(0))
                         for q in levels], number(0)),
            lambda t: F.transform(s, lambda x: xor(x, t))))

    def interleave(axes: Column) -> Column:
        taken = [F.shiftright(F.get(axes, F.lit(i)), b).bitwiseAND(number(1)) * number(1 << (b * n + n - 1 - i))
                 for b in range(bits) for i in range(n)]
        return reduce(lambda a, b: a + b, taken)

    axes = F.array(*[c.cast("long") for c in cells])
    steps = [F.struct(number(q).alias("level"), F.lit(i).alias("axis")) for q in levels for i in range(n)]
    turned = F.aggregate(F.array(*steps), axes, turn) if steps else axes
    return given(given(turned, gray), interleave)


def _codes(df: DataFrame, dimensions: list[str]) -> dict[str, Column]:
    """A number for every dimension that keeps its order.  Text is read from where its
    least and greatest value first differ, seven bytes far."""
    texts = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    ends = df.agg(*[f(F.col(f"`{d}`")).alias(f"{name}{i}") for i, d in enumerate(texts)
                    for name, f in (("min", F.min), ("max", F.max))] or [F.lit(0)]).first()
    codes = {}
    for d in dimensions:
        value = F.col(f"`{d}`")
        if d in texts:
            low, high = ((ends[f"{e}{texts.index(d)}"] or "").encode() for e in ("min", "max"))
            same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            digits = F.rpad(F.substring(F.hex(F.encode(value, "UTF-8")), 2 * same + 1, 14), 14, "0")
            value = F.conv(digits, 16, 10)
        codes[d] = F.coalesce(value.cast("double"), F.lit(-1.0))
    return codes


def assign(df: DataFrame, dimensions: list[str], shards: int, order: list[str],
           bits: int = 4) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without a gap in every shard).

    ``dimensions`` are number or text columns; nulls sort first.  ``order`` settles the
    order within a cell; rows that are equal in it and in all dimensions may take one
    another's slots.  Row counts of two shards differ by one at most; with fewer rows
    than shards some shards stay empty, and an empty table stays empty.  Existing columns
    named ``shard`` or ``slot`` are replaced."""
    df = df.drop("shard", "slot")
    codes = _codes(df, dimensions)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    stats = df.agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(code, shares, 10_000).alias(f"cuts{i}") for i, code in enumerate(codes.values())]).first()
    total = stats["n"]
    cells = [F.size(F.filter(F.array(*map(F.lit, stats[f"cuts{i}"] or [0.0])), lambda cut: cut < code))
             for i, code in enumerate(codes.values())]
    placed = df.withColumn("__cell", curve_index(cells, bits)).withColumn(
        "__spread", F.xxhash64(*[F.col(f"`{c}`") for c in order]))
    # At most 2^(bits * dimensions) cells and PIECES more rows: small at every input size.
    counts = placed.groupBy("__cell").agg(F.ceil(F.count(F.lit(1)) * PIECES / max(total, 1)).alias("__pieces"))
    placed = placed.join(F.broadcast(counts), "__cell").withColumn("__piece", F.pmod("__spread", "__pieces"))
    before = Window.orderBy("__cell", "__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("__cell", "__piece").agg(F.count(F.lit(1)).alias("__n")).select(
        "__cell", "__piece", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__cell", "__piece").orderBy(*[F.col(f"`{c}`") for c in order])
    rank = F.col("__start") + F.row_number().over(within) - 1
    return (placed.join(F.broadcast(starts), ["__cell", "__piece"]).withColumn("__rank", rank)
            .withColumn("shard", F.expr(f"int(__rank * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"__rank - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("__cell", "__spread", "__pieces", "__piece", "__start", "__rank"))


def write(assigned: DataFrame, path: str) -> None:
    """Write every shard as one folder ``shard=N`` of rows in slot order."""
    (assigned.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
