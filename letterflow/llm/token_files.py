"""Tokenised corpora as one long id array with Elias-Fano coded document boundaries.

:func:`write` sorts documents by id, encodes their texts and stores them as segments of a
few megabytes: the concatenated token ids, two or four bytes each, and the end of every
document in them.  The ends only rise, so :class:`Boundaries` keeps them in about
``2 + log2(average length)`` bits a document and still finds any one directly.  Segments
are rows of a Parquet folder, because every store that Spark writes to can hold that and
a task that is run again leaves no half-written file.

Each task sees one id range and holds one segment at a time, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from letterflow.llm.word_hashes import slices, span_hashes, word_spans
from letterflow.llm.word_index import Ragged, WordIndex

SEGMENT_IDS = 1 << 21
BLOCK_BYTES = 512
#: Words whose ids a worker remembers before it starts over.
KNOWN_WORDS = 1 << 20

#: Kinds of ASCII characters that such tokenizers take apart: letters, digits and other visible ones.
_KIND = np.zeros(256, dtype=np.int8)
_KIND[33:127] = 3
_KIND[65:91] = _KIND[97:123] = 1
_KIND[48:58] = 2
_LETTER = _KIND == 1

SEGMENTS = ("part int, segment int, doc_ids array<bigint>, ids binary, id_bytes int, "
            "low_bits int, low binary, high binary, ranks binary")


class Boundaries:
    """A rising sequence of numbers in Elias-Fano form.

    The lowest ``low_bits`` of each number are stored as they are.  The rest is a bit
    vector with one set bit per number: the i-th set bit stands at ``i + (number >> low_bits)``.
    ``ranks`` counts the set bits before every 512th byte, so one number is found in the
    512 bytes that hold its bit."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, ranks: bytes):
        self.low_bits, self.low, self.high, self.ranks = low_bits, low, high, ranks

    @classmethod
    def encode(cls, numbers: np.ndarray) -> Boundaries:
        numbers = numbers.astype(np.int64)
        n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.packbits(((numbers[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8))
        places = (numbers >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        high[places] = 1
        ranks = np.searchsorted(places, np.arange(0, len(high), 8 * BLOCK_BYTES))
        return cls(low_bits, low.tobytes(), np.packbits(high).tobytes(), ranks.astype("<u4").tobytes())

    def _low(self, first: int, n: int) -> np.ndarray:
        begin, end = first * self.low_bits, (first + n) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[begin // 8:-(-end // 8)], np.uint8))
        bits = bits[begin % 8:begin % 8 + n * self.low_bits].reshape(n, self.low_bits)
        return bits @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def all(self, n: int) -> np.ndarray:
        """The first ``n`` numbers."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))[:n]
        return ((places - np.arange(n)) << self.low_bits) + self._low(0, n)

    def __getitem__(self, i: int) -> int:
        ranks = np.frombuffer(self.ranks, "<u4")
        block = int(np.searchsorted(ranks, i, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high[block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES], np.uint8))
        place = 8 * BLOCK_BYTES * block + int(np.flatnonzero(bits)[i - int(ranks[block])])
        return ((place - i) << self.low_bits) + int(self._low(i, 1)[0])


def byte_letters() -> dict[int, str]:
    """The visible character that byte-level tokenizers write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _joined(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> str:
    """ASCII words at these places, with a space between each two."""
    sizes = stops - starts + 1
    first = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
    text = data[np.minimum(places, len(data) - 1)]
    text[first[1:] - 1] = 32
    return text[:-1].tobytes().decode("ascii")


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer treats every run between white space alone, and takes letters, digits
    and punctuation apart, so each distinct piece is encoded once and remembered by its hash."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model alone, for words that only need lower case and the byte letters before it.
        self.letters = byte_letters() | {32: " "}
        self.by_model = Tokenizer(self.tokenizer.model)
        self.by_model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        # These examples tell whether the tokenizer prepares its texts in the usual way.
        words = ["Word", "Éçà", "straße", "x"]
        self.direct = bool(suffix) and all(
            np.array_equal(a, b) for a, b in zip(self._by_model(" ".join(words)), self._by_tokenizer(words)))
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = WordIndex(), Ragged(f"<u{self.id_bytes}")

    def _by_model(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words between single spaces, end to end, and how many each word has."""
        if not text:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = text.lower().encode().decode("latin-1").translate(self.letters)
        ids = np.array(self.by_model.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def _by_tokenizer(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype=np.int64), np.array([len(x) for x in found], np.int64)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        """Encode the words at these places and remember them by their hashes."""
        other = np.concatenate(([0], np.cumsum(~_LETTER[data])))
        ascii_letters = (other[starts] == other[stops]) & self.direct
        rows = np.flatnonzero(~ascii_letters)
        words = [data[a:b].tobytes().decode() for a, b in zip(starts[rows].tolist(), stops[rows].tolist())]
        # A capital I with a dot gets a combining mark in lower case, which stands apart from letters.
        plain = np.array([self.direct and w.isalpha() and max(w) < "\u0250" and w.lower().isalpha() for w in words], bool)
        parts = [self._by_model(_joined(data, starts[ascii_letters], stops[ascii_letters])),
                 self._by_model(" ".join([w for w, p in zip(words, plain) if p])),
                 self._by_tokenizer([w for w, p in zip(words, plain) if not p])]
        self.known.add(hashes[np.concatenate((np.flatnonzero(ascii_letters), rows[plain], rows[~plain]))])
        self.ids.extend(*map(np.concatenate, zip(*parts)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, in order; a null text has none."""
        for first, end, data, offsets in slices(texts):
            starts, stops = word_spans(data, offsets)
            lowered = data.tobytes().lower()
            fold_case = self.direct and not any(s in lowered for s in self.special)
            if fold_case:
                kind = _KIND[data]
                apart = (kind[:-1] != kind[1:]) & (kind[:-1] > 0) & (kind[1:] > 0)
                apart &= (data[:-1] != ord("'")) | (kind[1:] != 1)  # 's and the like are one piece
                apart[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
                cuts = np.flatnonzero(apart) + 1
                starts, stops = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((stops, cuts)))
            hashes = span_hashes(data, starts, stops, fold_case)
            if self.known.n > KNOWN_WORDS:
                self._forget()
            numbers = self.known.find(hashes)
            new = np.flatnonzero(numbers < 0)
            if len(new):
                distinct, example = np.unique(hashes[new], return_index=True)
                self._learn(distinct, data, starts[new[example]], stops[new[example]])
                numbers[new] = self.known.find(hashes[new])
            ids, total = self.ids.take(numbers)
            cuts = total[np.searchsorted(starts, offsets)]
            for i in range(end - first):
                yield ids[cuts[i]:cuts[i + 1]]


_encoders: dict[str, WordEncoder] = {}


def encoder_of(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of all documents (``doc_id``, ``text``) in ascending ``doc_id`` order.

    ``tokenizer`` is a JSON file that all executors can read, of a tokenizer that drops
    white space.  ``end_id`` follows every document, so a null or empty text is that id
    alone.  Null ids come first; rows with equal ids are all kept, in a fixed order.  An
    empty table gives an empty folder that :func:`read` accepts."""
    order = ["doc_id", F.xxhash64("text")]

    def pack(part: int, segment: int, doc_ids: list, ids: list[np.ndarray], id_bytes: int) -> pa.RecordBatch:
        ends = Boundaries.encode(np.cumsum([len(x) for x in ids]))
        columns = {"part": part, "segment": segment, "doc_ids": doc_ids, "ids": np.concatenate(ids).tobytes(),
                   "id_bytes": id_bytes, "low_bits": ends.low_bits, "low": ends.low, "high": ends.high,
                   "ranks": ends.ranks}
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.int32(),
                 pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(columns.values(), kinds)],
                                          names=list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=f"<u{encoder.id_bytes}")
        doc_ids, ids, size, segment = [], [], 0, 0
        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(np.concatenate((own, end)))
                size += len(own) + 1
                if size >= SEGMENT_IDS:
                    yield pack(part, segment, doc_ids, ids, encoder.id_bytes)
                    doc_ids, ids, size, segment = [], [], 0, segment + 1
        if ids:
            yield pack(part, segment, doc_ids, ids, encoder.id_bytes)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
     .sortWithinPartitions(*order).mapInArrow(run, SEGMENTS).write.parquet(path))


def read(segments: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files: the number of ids
    before it in the whole corpus, its own count with the end id, and its ids as
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = Boundaries(row["low_bits"], row["low"], row["high"], row["ranks"]).all(len(row["doc_ids"]))
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                begins = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array([row["segment"]] * len(ends), pa.int32()), pa.array(begins, pa.int64()),
                    pa.array(ends - begins, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], names=["doc_id", "part", "segment", "begin", "n_tokens", "ids"])

    docs = segments.mapInArrow(run, "doc_id long, part int, segment int, begin long, n_tokens long, ids binary")
    # A few numbers per segment, first summed within each part and then over the parts.
    sizes = segments.select("part", "segment", (F.octet_length("ids") / F.col("id_bytes")).cast("long").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("of_part"))
    starts = sizes.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("of_segment"))
    return docs.join(starts.join(parts, "part"), ["part", "segment"]).select(
        "doc_id", (F.col("of_part") + F.col("of_segment") + F.col("begin")).alias("start"), "n_tokens", "ids")
