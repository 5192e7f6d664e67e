"""Benchmark decontamination with suffix arrays of the training text.

Each task cuts its documents into shards of a few megabytes and sorts the suffixes of a
shard, word by word; suffixes that begin as no benchmark suffix does are left out.  The
benchmark's suffixes are binary-searched in every shard, which finds all places where a run
of its words stands verbatim, and neighbouring finds are joined into the longest matches.
Documents are neither shuffled nor collected; a lost task is simply run again.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.  A
window is 13 consecutive words of an item; an item with fewer words is one window, and
an item without words matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterflow.llm.word_hashes import alphanumeric_words, slices

WINDOW = 13
SHARD_BYTES = 1 << 21
#: Benchmark text searched in one pass over the documents; a larger benchmark takes more.
BLOCK_BYTES = 1 << 25

MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("item_word", T.IntegerType()),
    T.StructField("word", T.IntegerType()), T.StructField("n_words", T.IntegerType())]))


def suffix_array(sequence: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The suffixes that begin at ``starts``, ordered by their first ``WINDOW`` values."""
    return starts[np.lexsort([sequence[starts + i] for i in reversed(range(WINDOW))])]


class Queries:
    """All windows of a block of benchmark items, ready to be searched."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids = [i for i, _ in items]
        of, at, size, rows = [], [], [], []
        row = 0
        for first, end, data, offsets in slices(pa.array([t for _, t in items], pa.large_string())):
            hashes, starts = alphanumeric_words(data, offsets)
            for i in range(end - first):
                own = hashes[starts[i]:starts[i + 1]]
                span = min(WINDOW, len(own))
                for k in range(len(own) - span + 1 if span else 0):
                    of.append(row + i)
                    at.append(k)
                    size.append(span)
                    rows.append(np.pad(own[k:k + span], (0, WINDOW - span)))
            row += end - first
        self.of, self.at, self.size = (np.array(x, dtype=np.int64) for x in (of, at, size))
        self.words = np.array(rows, dtype=np.uint64).reshape(-1, WINDOW)
        self.used = np.arange(WINDOW) < self.size[:, None]
        # A suffix can only match if its first words are the first words of a query.
        self.head = min(3, *self.size.tolist()) if len(self.size) else 1
        self.heads = np.zeros(1 << 22, dtype=bool)
        self.heads[self._head(self.words.T)] = True

    def _head(self, words: np.ndarray) -> np.ndarray:
        """Slot in ``heads`` of the words' first rows."""
        return sum(words[i] * np.uint64(2 * i + 1) for i in range(self.head)) >> np.uint64(42)

    def _bound(self, sequence: np.ndarray, suffixes: np.ndarray, which: np.ndarray, upper: bool) -> np.ndarray:
        words, used = self.words[which], self.used[which]
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(suffixes))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(suffixes) - 1)
            found = sequence[suffixes[middle][:, None] + np.arange(WINDOW)]
            differs = (found != words) & used
            first = differs.argmax(axis=1)[:, None]
            less = (np.take_along_axis(found, first, 1) < np.take_along_axis(words, first, 1))[:, 0]
            right = np.where(differs.any(axis=1), less, upper)
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def search(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, place)`` of every occurrence; the sequence ends in ``WINDOW`` zeros."""
        n = len(sequence) - WINDOW
        heads = self._head([sequence[i:n + i] for i in range(self.head)])
        suffixes = suffix_array(sequence, np.flatnonzero(self.heads[heads]))
        if not len(suffixes):
            return suffixes, suffixes
        every = np.arange(len(self.of))
        low = self._bound(sequence, suffixes, every, upper=False)
        here = sequence[suffixes[np.minimum(low, len(suffixes) - 1)][:, None] + np.arange(WINDOW)]
        hit = np.flatnonzero((low < len(suffixes)) & ~((here != self.words) & self.used).any(axis=1))
        low, high = low[hit], self._bound(sequence, suffixes, hit, upper=True)
        count = high - low
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), suffixes[np.repeat(low, count) + step]

    def longest(self, sequence: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, item word, place, words)`` of the longest verbatim matches, by place."""
        if not len(self.of):
            return
        query, place = self.search(sequence)
        if not len(query):
            return
        item, line = self.of[query], place - self.at[query]
        order = np.lexsort((place, line, item))
        item, line, place, query = item[order], line[order], place[order], query[order]
        follows = np.zeros(len(item), dtype=bool)
        follows[1:] = (item[1:] == item[:-1]) & (line[1:] == line[:-1]) & (place[1:] == place[:-1] + 1)
        starts = np.flatnonzero(~follows)
        ends = np.append(starts[1:], len(item)) - 1
        words = place[ends] - place[starts] + self.size[query[ends]]
        for i in np.argsort(place[starts], kind="stable"):
            yield int(item[starts[i]]), int(self.at[query[starts[i]]]), int(place[starts[i]]), int(words[i])


def _matches(texts: pa.Array, queries: Queries) -> Iterator[tuple[int, list]]:
    """Word count and matches of every text, in order."""
    for first, end, data, offsets in slices(texts, SHARD_BYTES):
        hashes, at = alphanumeric_words(data, offsets)
        # One zero after each document keeps matches from running into the next.
        sequence = np.zeros(len(hashes) + end - first + WINDOW, dtype=np.uint64)
        document = np.repeat(np.arange(end - first), np.diff(at))
        sequence[np.arange(len(hashes)) + document] = hashes
        begins = at[:-1] + np.arange(end - first)
        found: list[list] = [[] for _ in range(end - first)]
        for item, item_word, place, words in queries.longest(sequence):
            row = int(np.searchsorted(begins, place, side="right")) - 1
            found[row].append((queries.ids[item], item_word, place - int(begins[row]), words))
        yield from zip(np.diff(at).tolist(), found)


def find(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words`` and ``matches``: for every document the longest verbatim matches with
    benchmark items (``item_id``, its first word there, first word here, number of words).

    A null or empty text has no words and no matches; so has every text if the benchmark
    is empty.  Existing columns of these names are replaced."""
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    docs = docs.drop("n_words", "matches")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        docs = _find(docs, [tuple(r) for r in part.collect()], text, keep_text or block + 1 < blocks)
    return docs


def _find(docs: DataFrame, items: list[tuple[str, str]], text: str, keep_text: bool) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(items)
    kept = [f for f in docs.schema if f.name not in ("n_words", "matches") and (keep_text or f.name != text)]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("matches", MATCHES)])
    names, kind = [f.name for f in kept], pa.list_(pa.struct([
        ("item_id", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()), ("n_words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(shipped.value)
        for batch in batches:
            counts, found = [], []
            for n, matches in _matches(batch[text], queries):
                counts.append(n)
                found.append([dict(zip(("item_id", "item_word", "word", "n_words"), m)) for m in matches])
            if "matches" in batch.schema.names:
                found = [a + b for a, b in zip(batch["matches"].to_pylist(), found)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(counts, pa.int64()), pa.array(found, kind)],
                names=[*names, "n_words", "matches"])

    return docs.mapInArrow(run, schema)


def hit_words(matches: Column) -> Column:
    """Words of the document inside any match; overlaps count once."""
    return F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["word"], (m["word"] + m["n_words"]).alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, m: F.struct(
            F.greatest(acc["end"], m["end"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(acc["end"], m["word"]))).alias("n")),
        lambda acc: acc["n"]).cast("long")


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """A twentieth of the words or more stands in the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
