"""How the tokens of a byte-level tokenizer and of a SentencePiece model line up in the same texts.

Both token rows cover the bytes of a text, preceded by a space.  The tokens of a row and the
bytes form a sparse 0/1 matrix in compressed rows; the product of one matrix with the other's
transpose, row by row after Gustavson, holds the shared bytes of every two tokens that overlap.
Where tokens of both rows end together a group ends, and the product of the token-group
matrices links the tokens of each group with one another.

Neither tokenizer joins a space to what stands before it, so each distinct word is encoded and
aligned once per worker, and texts are put together from their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from letterflow.llm.token_files import byte_letters
from letterflow.llm.word_hashes import scramble, slices, span_hashes
from letterflow.llm.word_index import Ragged, WordIndex

#: Words that a worker remembers before it starts over, and links per stored block of documents.
KNOWN_WORDS, BLOCK_LINKS = 1 << 18, 1 << 20

#: Bytes after a space that can't belong to another white-space character.
_STARTS_WORD = np.zeros(256, dtype=bool)
_STARTS_WORD[33:127] = _STARTS_WORD[0xC3:0xE1] = _STARTS_WORD[0xE4:0xF5] = True


@dataclass
class Rows:
    """A sparse 0/1 matrix: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[order]
        return Rows(np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width)))),
                    rows, len(self.starts) - 1)

    def row_sizes(self, other: Rows) -> np.ndarray:
        """Terms that each row of the product adds up, found without forming it."""
        sums = np.concatenate(([0], np.cumsum(np.diff(other.starts)[self.columns])))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def product(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of what isn't zero in the product, in order."""
        sizes = np.diff(other.starts)[self.columns]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - first, sizes)
        keys = np.repeat(np.arange(len(self.starts) - 1), self.row_sizes(other)) * max(other.width, 1) + other.columns[places]
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        return *np.divmod(keys[at], max(other.width, 1)), np.diff(np.append(at, len(keys)))


def incidence(ends: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens that end there."""
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate(([0], ends)), np.arange(total), total)


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every two tokens that overlap, with their shared bytes."""
    return incidence(a_ends).product(incidence(b_ends).transposed())


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Rows, Rows]:
    """Tokens by groups, for both rows."""
    common = np.intersect1d(a_ends, b_ends)
    return tuple(Rows(np.arange(len(ends) + 1), np.searchsorted(common, ends), len(common)) for ends in (a_ends, b_ends))


class Aligner:
    """Words with their tokens, groups and links, remembered by number."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.a, self.b = Tokenizer.from_file(byte_tokenizer), sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a.encode_special_tokens = True
        self.bytes_of = self._token_bytes()
        self.forget()

    def _token_bytes(self) -> tuple[Ragged, Ragged]:
        letters = {c: b for b, c in byte_letters().items()}
        a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            a[i] = bytes(map(letters.__getitem__, token)) if all(map(letters.__contains__, token)) else token.encode()
        b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        found = Ragged(np.uint8), Ragged(np.uint8)
        for table, tokens in zip(found, (a, b)):
            table.extend(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens]))
        return found

    def forget(self) -> None:
        """Start over, with other numbers for words and for pairs of token ids."""
        self.known, self.text, self.ids = WordIndex(), [], (Ragged(np.int32), Ragged(np.int32))
        self.pairs, self.pair_ids, self.links = WordIndex(), Ragged(np.int64), Ragged(np.int32)
        # For every word: whether it is lost, its tokens of both kinds and its groups.
        self.counts = Ragged(np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        ids = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)], self.b.encode([t[1:] for t in texts], num_threads=1)
        given, sizes = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
        whole = np.ones(len(words), dtype=bool)
        for own, table in zip(ids, self.bytes_of):
            n = np.array([len(x) for x in own])
            data, ends = table.take(np.array([i for x in own for i in x], dtype=np.int64))
            lengths = np.diff(ends[np.concatenate(([0], np.cumsum(n)))])
            same = lengths == sizes
            if same.all():
                wrong = np.concatenate(([0], np.cumsum(data != given)))[np.concatenate(([0], np.cumsum(sizes)))]
                whole &= np.diff(wrong) == 0
            else:
                at, begin = np.concatenate(([0], np.cumsum(lengths))), np.concatenate(([0], np.cumsum(sizes)))
                whole &= [bool(s) and np.array_equal(data[at[i]:at[i + 1]], given[begin[i]:begin[i + 1]]) for i, s in enumerate(same)]
        # Words that a tokenizer doesn't restore have no tokens here, and neither has their text.
        a, b = ([x if w else [] for x, w in zip(own, whole)] for own in ids)
        flat = [np.array([i for x in own for i in x], dtype=np.int64) for own in (a, b)]
        ends = [np.cumsum(np.diff(table.ends)[own]) for own, table in zip(flat, self.bytes_of)]
        x, y, _ = links(*ends)
        of_word = np.repeat(np.arange(len(words)), [len(i) for i in a])
        keys = scramble((flat[0][x] << 32 | flat[1][y]).astype(np.uint64))
        new, example = np.unique(keys, return_index=True)
        unknown = self.pairs.find(new) < 0
        self.pairs.add(new[unknown])
        self.pair_ids.extend((flat[0][x] << 32 | flat[1][y])[example[unknown]], np.ones(unknown.sum(), np.int64))
        self.links.extend(self.pairs.find(keys), np.bincount(of_word[x], minlength=len(words)))
        by_group = groups(*ends)
        group_of = by_group[0].columns, by_group[1].columns
        n_groups = np.bincount(of_word[np.flatnonzero(np.diff(group_of[0], prepend=-1))], minlength=len(words))
        sizes = [np.array([len(i) for i in own], dtype=np.int64) for own in (a, b)]
        for table, own, n in zip(self.ids, flat, sizes):
            table.extend(own, n)
        self.counts.extend(np.stack((~whole, *sizes, n_groups), axis=1).ravel(), np.full(len(words), 4))
        self.text += self._written(flat, group_of, n_groups)
        self.known.add(hashes)

    @staticmethod
    def _written(flat: list[np.ndarray], group_of: tuple[np.ndarray, np.ndarray], n_groups: np.ndarray) -> list[bytes]:
        """The groups of each word as text: ``a1,a2|b1;a3|b2``."""
        total, sides = int(n_groups.sum()), []
        for ids, of in zip(flat, group_of):
            cuts = np.searchsorted(of, np.arange(total + 1)).tolist()
            names = [str(i) for i in ids.tolist()]
            sides.append([names[a] if b == a + 1 else ",".join(names[a:b]) for a, b in zip(cuts, cuts[1:])])
        joined = [f"{a}|{b}" for a, b in zip(*sides)]
        cuts = np.concatenate(([0], np.cumsum(n_groups))).tolist()
        return [";".join(joined[a:b]).encode() for a, b in zip(cuts, cuts[1:])]

    def words(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of texts: the number of rows, their words and where each row begins in them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(blank, texts, nothing))
        for first, end, data, offsets in slices(spaced):
            begins = np.zeros(len(data) + 1, dtype=bool)
            begins[1:-2] = ((data[1:-1] == 32) & (data[:-2] != 32) & (data[:-2] != 0x81) & _STARTS_WORD[data[2:]])
            begins[offsets] = True
            starts = np.flatnonzero(begins[:-1])
            stops = np.append(starts[1:], len(data))[:len(starts)]
            hashes = span_hashes(data, starts, stops, fold_case=False)
            numbers = self.known.find(hashes)
            new = np.flatnonzero(numbers < 0)
            if len(new):
                distinct, example = np.unique(hashes[new], return_index=True)
                spans = zip(starts[new[example]].tolist(), stops[new[example]].tolist())
                self._learn(distinct, [data[a:b].tobytes() for a, b in spans])
                numbers[new] = self.known.find(hashes[new])
            yield end - first, numbers, np.searchsorted(starts, offsets)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """One aligner for all tasks of a worker process."""
    key = byte_tokenizer, piece_model
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


ALIGNED = ("doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int, bytes: int>>, "
           "groups array<struct<a: int, b: int>>")


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Both token rows of every document (``doc_id``, ``text``) and how they line up.

    ``links`` names every two tokens that share bytes by their places, and ``groups`` how many
    tokens of each kind every group has.  Texts that are null or empty, or that one tokenizer
    doesn't restore, have no tokens.  Rows without an id and repeated rows are treated like any
    other, and other columns are left out.  Both files must be readable by all executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for batch in batches:
            doc_ids, rows = iter(batch["doc_id"].to_pylist()), []
            for n, words, cuts in aligner.words(batch["text"]):
                for i in range(n):
                    own = words[cuts[i]:cuts[i + 1]]
                    if aligner.counts.take(own)[0][::4].any():
                        own = own[:0]
                    ids = [table.take(own)[0] for table in aligner.ids]
                    ends = [np.cumsum(np.diff(table.ends)[x]) for table, x in zip(aligner.bytes_of, ids)]
                    sizes = [np.bincount(g.columns, minlength=g.width) for g in groups(*ends)]
                    rows.append({"doc_id": next(doc_ids), "a_ids": ids[0], "b_ids": ids[1],
                                 "links": [dict(zip(("a", "b", "bytes"), x)) for x in zip(*links(*ends))],
                                 "groups": [dict(zip("ab", x)) for x in zip(*sizes)]})
                if aligner.known.n > KNOWN_WORDS:
                    aligner.forget()
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32())),
                ("links", pa.list_(pa.struct([(x, pa.int32()) for x in ("a", "b", "bytes")]))),
                ("groups", pa.list_(pa.struct([(x, pa.int32()) for x in "ab"])))]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def group_links(aligned: DataFrame) -> DataFrame:
    """Every two tokens of one group, by their places: as many rows as the sizes of each
    group's sides multiplied, so meant for chosen documents."""
    before = lambda side: F.aggregate(F.slice("groups", 1, F.col("pos")), F.lit(0), lambda n, g: n + g[side])
    places = lambda side: F.sequence(F.col(f"before_{side}"), F.col(f"before_{side}") + F.col(f"col.{side}") - 1)
    each = aligned.select("doc_id", "groups", F.posexplode("groups")).select(
        "doc_id", "col", before("a").alias("before_a"), before("b").alias("before_b"))
    return each.select("doc_id", F.explode(places("a")).alias("a"), places("b").alias("of_b")).select(
        "doc_id", "a", F.explode("of_b").alias("b"))


BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, n_pairs array<int>, places binary, times binary, pairs array<long>, docs array<long>")
STATISTICS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string")


def _blocks(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Documents in blocks; each block lists its distinct linked id pairs once, with the
    number of its documents that hold them, and its documents refer to that list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 33
        columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "places", "times"]
        held: dict[str, list] = {c: [] for c in columns}

        def flush() -> pa.RecordBatch:
            nonlocal block
            places = np.concatenate(held["places"])
            used, own, docs = np.unique(places, return_inverse=True, return_counts=True)
            row = {c: [x for part in held[c] for x in part] for c in columns[:7]} | {
                "block": block, "places": own.astype("<i4").tobytes(), "docs": docs,
                "times": np.concatenate(held["times"]).astype("<i4").tobytes(), "pairs": aligner.pair_ids.take(used)[0]}
            for part in held.values():
                part.clear()
            block += 1
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("block", pa.int64())] + [(c, pa.list_(pa.int64())) for c in columns[:5]]
                + [("groups_sha256", pa.list_(pa.string())), ("n_pairs", pa.list_(pa.int32())), ("places", pa.binary()),
                   ("times", pa.binary()), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))]))

        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for n, words, cuts in aligner.words(batch["text"]):
                counts = aligner.counts.take(words)[0].reshape(-1, 4)
                sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(counts, axis=0, dtype=np.int64)))
                sums = sums[cuts[1:]] - sums[cuts[:-1]]
                whole = (sums[:, 0] == 0) & (cuts[1:] > cuts[:-1])
                found, at = aligner.links.take(words)
                n_links = np.diff(at[cuts]) * whole
                of_row = np.repeat(np.arange(n), np.diff(at[cuts]))
                keys, times = np.unique((of_row << 32 | found)[whole[of_row]], return_counts=True)
                held["doc_id"].append(doc_ids[:n])
                del doc_ids[:n]
                for name, values in zip(columns[1:5], (*(sums[:, 1:] * whole[:, None]).T, n_links)):
                    held[name].append(values.tolist())
                numbers = words.tolist()
                held["groups_sha256"].append([
                    hashlib.sha256(b";".join([aligner.text[w] for w in numbers[a:b]])).hexdigest() if own else ""
                    for a, b, own in zip(cuts.tolist(), cuts[1:].tolist(), whole.tolist())])
                held["n_pairs"].append(np.bincount(keys >> 32, minlength=n).tolist())
                held["places"].append(keys & 0xFFFFFFFF)
                held["times"].append(times)
                full = aligner.known.n > KNOWN_WORDS
                if full or sum(map(len, held["places"])) > BLOCK_LINKS:
                    yield flush()
                if full:
                    aligner.forget()
        if held["doc_id"]:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def statistics(docs: DataFrame, byte_tokenizer: str, piece_model: str, path: str) -> DataFrame:
    """How both token rows of every document line up, and how common its links are.

    The count of two linked ids is the number of documents that hold them linked.  ``n_best``
    are the links whose count is the highest of their first id, ``count_sum`` adds up the
    counts of all links, and ``groups_sha256`` is the checksum of the ids written by groups as
    ``a1,a2|b1;a3|b2``.  Documents are treated as in :func:`align`; those without tokens have
    zeros and an empty checksum.  What is known before the counts is stored under ``path``,
    which all executors must reach."""
    _blocks(docs, byte_tokenizer, piece_model).write.parquet(path)
    stored = docs.sparkSession.read.schema(BLOCKS).parquet(path)
    # A block asks for each of its pairs once, however many documents hold it.
    asked = stored.select("block", F.posexplode(F.arrays_zip("pairs", "docs"))).select(
        "block", F.col("pos").alias("place"), F.col("col.pairs").alias("pair"), F.col("col.docs").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    ranked = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.join(ranked, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                answers = row["answers"].flatten()
                counts, best = (np.concatenate((x.to_numpy(zero_copy_only=False), [0])) for x in answers.flatten()[1:])
                places, times = (np.frombuffer(row[c][0].as_py(), "<i4").astype(np.int64) for c in ("places", "times"))
                cuts = np.concatenate(([0], np.cumsum(row["n_pairs"].flatten().to_numpy())))
                sums = [np.concatenate(([0], np.cumsum(times * x[places])))[cuts].astype(np.int64) for x in (best, counts)]
                yield pa.RecordBatch.from_arrays(
                    [row[c].flatten() for c in names] + [pa.array(np.diff(x)) for x in sums] + [row["groups_sha256"].flatten()],
                    names=names + ["n_best", "count_sum", "groups_sha256"])

    return stored.drop("pairs", "docs").join(answers, "block", "left").mapInArrow(run, STATISTICS)
