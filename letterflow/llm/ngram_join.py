"""Near-duplicate classes: a Jaccard join on word shingles with a count-vector R-tree.

A document is its set of distinct five-word shingles.  Hashed into groups, the set becomes a
point of group counts, and the summed coordinate minima of two points bound the overlap of
their sets from above.  Larger sets get more groups, as counts of many shingles each would
look alike.  The join has these steps:

1. Equal sets are merged into one node; copies need no comparison.
2. Nodes meet in blocks, one for each of their 16 smallest shingle hashes.  Two sets with a
   similarity of 0.8 share none of these with a probability of 0.2^16, about as unlikely as a
   hash collision.  A shingle that very many texts quote makes a large block of mostly
   unrelated texts; nodes stay in it, as it may be all that two similar texts share.
3. In every block a few central nodes are compared with the others.  This ties large groups
   of near copies together with one comparison per member.
4. An R-tree over each block's points, folded to equal length, finds the pairs that are still
   in different classes and whose bound allows a link.  Nodes of the tree that hold nothing
   else are skipped.  Two texts may share many hashes and meet in as many blocks; the first of
   these gives the pair.  What is found here and in step 3 also has to pass the bound of the
   whole points.
5. Surviving pairs are verified on the full sets, and links become classes.

Blocks above a size are cut into tiles that are compared with each other, so no task holds
an unbounded block and no pair is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterflow.llm.word_hashes import shingle_sets
from letterflow.operators.components import connected_components
from letterflow.session import checkpoint_root

#: The least number of groups, and shingles per group at most on average.
GROUPS, PER_GROUP = 128, 8
KEYS = 16
TILE = 2048
LEAF = 32
#: The highest group count that a point holds; it stands for any higher one too.
MOST = 255
#: Up to so many ids are sent to all executors, which saves a shuffle of every text.
SENT_IDS = 1_000_000


def sketches(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``doc_id``, the set's size, its digest, smallest hashes and point of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, points = [], [], [], []
            for found in shingle_sets(batch[text], size):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(found[:KEYS].view(np.int64))
                width = max(GROUPS, 1 << (len(found) // PER_GROUP).bit_length())
                counts = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width)
                points.append(np.minimum(counts, MOST).astype(np.uint8).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(points, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "keys", "point"])

    return docs.select("doc_id", text).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, keys array<long>, point binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(node, size, point, key, a, b, own, before)``: every node in all tiles of its blocks.

    ``own`` is the node's part of the block, which is ``a`` or ``b``; ``before`` are the node's
    keys below this one."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node", "key"), "tiles").cast("int")
    return (nodes.join(keyed.join(counts, "key"), "node")
            .withColumn("tiles", tiles).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("node", "size", "point", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                    "own", F.filter("keys", lambda k: k < F.col("key")).alias("before")))


def may_link(overlap: np.ndarray, sizes: np.ndarray, other: np.ndarray, similarity: int) -> np.ndarray:
    """Whether an overlap bound allows ``100 * intersection >= similarity * union``."""
    return (100 + similarity) * overlap >= similarity * (sizes + other)


def central_pairs(points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, similarity: int) -> Iterator[tuple]:
    """Pairs of central points with those that may link to them, for a few centres.

    Points whose counts agree best with the average come first: in a group of edited copies
    that is the text they were made from."""
    left = np.arange(len(points))
    for _ in range(8):
        if len(left) < 2:
            return
        own = points[left]
        centre = int(np.argmax(np.minimum(own, own.mean(axis=0)).sum(axis=1) / sizes[left])) if len(left) > 2 else 0
        overlap = np.minimum(own, own[centre]).sum(axis=1)
        near = may_link(overlap, sizes[left], sizes[left[centre]], similarity)
        near[centre] = False
        for i in left[near]:
            yield left[centre], i
        near[centre] = True
        left = left[~near]


def tree_pairs(points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, similarity: int) -> Iterator[tuple]:
    """All pairs with different labels that may link, from an R-tree of one level of leaves."""
    order = np.lexsort((labels, sizes))
    points, sizes, labels = points[order], sizes[order], labels[order]
    first = np.arange(0, len(points), LEAF)
    top, least = np.maximum.reduceat(points, first), sizes[first]
    low, high = np.minimum.reduceat(labels, first), np.maximum.reduceat(labels, first)
    for i in range(len(points)):
        leaves = np.arange(i // LEAF, len(first))
        leaves = leaves[(low[leaves] != labels[i]) | (high[leaves] != labels[i])]
        leaves = leaves[similarity * least[leaves] <= 100 * sizes[i]]
        leaves = leaves[may_link(np.minimum(top[leaves], points[i]).sum(axis=1), sizes[i], least[leaves], similarity)]
        if not len(leaves):
            continue
        found = (first[leaves][:, None] + np.arange(LEAF)).ravel()
        found = found[(found > i) & (found < len(points))]
        found = found[labels[found] != labels[i]]
        fits = may_link(np.minimum(points[found], points[i]).sum(axis=1), sizes[i], sizes[found], similarity)
        for j in found[fits]:
            yield order[i], order[j]


class _Points:
    """Points of different lengths.  Groups are the lowest bits of a hash, so a longer point is
    folded to a shorter one's groups by adding up its parts."""

    def __init__(self, points: list[bytes]):
        self.width = np.array([len(p) for p in points])
        self.place, self.of_width = np.zeros(len(points), dtype=np.int64), {}
        for width in np.unique(self.width).tolist():
            rows = np.flatnonzero(self.width == width)
            self.place[rows] = np.arange(len(rows))
            self.of_width[width] = np.frombuffer(b"".join([points[i] for i in rows]), np.uint8).reshape(-1, width)

    def folded(self, rows: np.ndarray, own: int, width: int) -> np.ndarray:
        """Points of length ``own`` as counts of ``width`` groups."""
        counts = self.of_width[own][self.place[rows]].astype(np.int32)
        counts[counts == MOST] = 1 << 20  # so that the summed minima still bound the overlap
        return counts.reshape(len(rows), own // width, width).sum(axis=1, dtype=np.int32)

    def equal(self) -> np.ndarray:
        """All points with the least number of groups."""
        out = np.zeros((len(self.width), GROUPS), dtype=np.int32)
        for width in self.of_width:
            rows = np.flatnonzero(self.width == width)
            out[rows] = self.folded(rows, width, GROUPS)
        return out

    def overlaps(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The most that each pair can share, by as many groups as both points have."""
        out, widths = np.zeros(len(x), dtype=np.int64), np.stack((self.width[x], self.width[y]), axis=1)
        for a, b in np.unique(widths, axis=0).tolist():
            rows, common = np.flatnonzero((widths == (a, b)).all(axis=1)), min(a, b)
            for part in np.array_split(rows, len(rows) * common // (1 << 20) + 1):
                out[part] = np.minimum(self.folded(x[part], a, common), self.folded(y[part], b, common)).sum(axis=1, dtype=np.int64)
        return out


def first_met(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether this tile is the first place where the two nodes of each pair meet.

    They also meet in the block of every other key that both have, and nodes of the same part
    of a block do so in each of its tiles; there the tile of that part alone counts."""
    own, one_part = rows["own"].to_numpy(), rows["a"][0] == rows["b"][0]
    before = {i: set(rows["before"][i].as_py()) for i in np.unique(np.concatenate((x, y))).tolist()}
    return np.array([(one_part or own[i] != own[j]) and before[i].isdisjoint(before[j])
                     for i, j in zip(x.tolist(), y.tolist())], dtype=bool)


def _pairs(blocks: DataFrame, search: Callable, similarity: int, once: bool = False) -> DataFrame:
    """Distinct pairs ``(x, y)`` that a search finds in the blocks (``label`` included).

    ``once`` is for a search that finds a pair wherever its nodes meet: only the first place
    gives the pair, so that the rows don't multiply with the keys and tiles that nodes share."""

    def pairs(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(rows)
        nodes, sizes, labels = (rows[c].to_numpy() for c in ("node", "size", "label"))
        points = _Points(rows["point"].to_pylist())
        x, y = np.array(list(search(points.equal(), sizes, labels, similarity)), dtype=np.int64).reshape(-1, 2).T
        if once:
            new = first_met(rows, x, y)
            x, y = x[new], y[new]
        fits = may_link(points.overlaps(x, y), sizes[x], sizes[y], similarity)
        ends = np.sort(np.stack((nodes[x[fits]], nodes[y[fits]]), axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["x", "y"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; one may reach over several batches."""
        block, held = None, []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("key", "a", "b")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for first, end in zip(cuts, cuts[1:]):
                if end > first:
                    if held and tuple(keys[:, first]) != block:
                        yield pairs(held)
                        held = []
                    block = tuple(keys[:, first])
                    held.append(batch.slice(first, end - first))
        if held:
            yield pairs(held)

    key = ["key", "a", "b"]
    return blocks.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "x long, y long").distinct()


def _similar(pairs: DataFrame, docs: DataFrame, sets: Callable, similarity: int) -> DataFrame:
    """The pairs whose sets are similar enough; ``sets`` reads them from the column ``held``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(sets(batch["held_x"]), sets(batch["held_y"])):
                both = np.concatenate((a, b))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= similarity * (len(both) - shared))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: docs.select(F.col("doc_id").alias(name), F.col("held").alias(f"held_{name}"))
    return pairs.join(side("x"), "x").join(side("y"), "y").mapInArrow(compare, "x long, y long")


def _texts(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``(doc_id, held)``: the texts of all documents in the pairs."""
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    return docs.select(F.col("doc_id").cast("long"), F.col(text).alias("held")).join(wanted, "doc_id", "left_semi")


def _sifted(pairs: DataFrame, docs: DataFrame, text: str, size: int, similarity: int) -> DataFrame:
    """The pairs that the first 16 bits of their hashes allow to link.

    Equal hashes have equal beginnings, so this counts no overlap too low.  It leaves few pairs
    whose texts have to be brought together."""

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(x >> np.uint64(48)).astype("<u2").tobytes() for x in shingle_sets(batch["held"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "held"])

    found = _texts(pairs, docs, text).mapInArrow(begin, "doc_id long, held binary")
    return _similar(pairs, found, lambda held: (np.frombuffer(x.as_buffer(), "<u2") for x in held), similarity)


def _verified(pairs: DataFrame, docs: DataFrame, text: str, size: int, similarity: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    The texts travel and not their sets, which are larger and can't be compressed."""
    return _similar(pairs, _texts(pairs, docs, text), lambda held: shingle_sets(held, size), similarity)


def classes(docs: DataFrame, text: str = "text", size: int = 5, similarity: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row.

    Two documents link if ``100 * intersection >= similarity * union`` of their sets; a text
    with fewer than ``size`` words is one shingle.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Null and empty texts link with nothing and name
    themselves.  Rows that share a ``doc_id`` count as one document; rows without one keep a
    null ``doc_id`` and never name a class."""
    checkpoint_root(docs.sparkSession)
    sketched = sketches(docs, text, size).checkpoint()
    nodes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"),
        F.first("point").alias("point"))
    blocks = _blocks(nodes).checkpoint()
    first = _pairs(blocks.drop("own", "before").withColumn("label", F.lit(0).cast("long")), central_pairs, similarity).checkpoint()
    links = _verified(first, docs, text, size, similarity).checkpoint()
    labels = connected_components(links, "x", "y").withColumnsRenamed({"component": "label"})
    labelled = blocks.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    second = _pairs(labelled, tree_pairs, similarity, once=True).join(first, ["x", "y"], "left_anti").checkpoint()
    sifted = _sifted(second, docs, text, size, similarity).checkpoint()
    more = _verified(sifted, docs, text, size, similarity).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.union(more), "x", "y").withColumnsRenamed({"component": "label"})
    named = nodes.select("digest", "node").join(labels, "node", "left").select(
        "digest", F.coalesce("label", "node").alias("component_id"))
    return sketched.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
