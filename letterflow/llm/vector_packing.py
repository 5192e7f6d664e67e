"""Training sequences filled by vector bin packing.

A sequence has room for so many tokens, so many segments and so many loss-bearing tokens.
An example takes some of each, and of the examples that fit, the one whose demands have the
largest dot product with what is still free goes in next: large ones while a sequence is
empty, and later those that need what it has most left of.  Where nothing fits whole, an
example is cut to fill the rest, so sequences have next to no padding.

Every task packs the rows that it reads, with a few hundred examples waiting at a time, so
nothing is shuffled and memory doesn't grow with the table or with a common text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterflow.llm.token_files import encoder_of

#: Examples and tokens that wait in a task to be placed.
WAITING, WAITING_TOKENS = 512, 1 << 19

SEQUENCES = ("sequence_id long, size int, ids binary, pieces array<struct<doc_id: long, start: long, "
             "length: long, offset: long, doc_tokens: long, learned: long>>")
_ARROW = pa.schema([
    ("sequence_id", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()),
    ("pieces", pa.list_(pa.struct([(n, pa.int64()) for n in (
        "doc_id", "start", "length", "offset", "doc_tokens", "learned")])))])


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""
    tokens: int = 4096
    segments: int = 256
    learned: int = 4096


class Packer:
    """Packs examples as they come; :meth:`add` and :meth:`finish` yield filled sequences,
    each as its padded size and its pieces ``(example, first token, end token)``.

    An example is ``(doc_id, ids, learned_from)``; its tokens from ``learned_from`` on bear
    loss.  With ``whole`` only those that exceed a limit by themselves are cut."""

    def __init__(self, limits: Limits, whole: bool = False):
        self.limits, self.whole = limits, whole
        self.examples: list = [None] * WAITING
        self.begin = np.zeros(WAITING, dtype=np.int64)
        self.tokens, self.learned = np.zeros(WAITING, dtype=np.int64), np.zeros(WAITING, dtype=np.int64)

    def _put(self, slot: int, example: tuple, begin: int) -> None:
        """Let the rest of an example wait; a slot without tokens is free."""
        size = len(example[1])
        self.examples[slot] = example if begin < size else None
        self.begin[slot], self.tokens[slot] = begin, size - begin
        self.learned[slot] = size - max(begin, min(example[2], size))

    def add(self, example: tuple) -> Iterator[tuple[int, list]]:
        room, begin, size = self.limits.tokens, 0, len(example[1])
        if not self.whole and self.limits.learned >= room:
            while size - begin >= room:  # fills sequences alone
                yield room, [(example, begin, begin + room)]
                begin += room
        if begin < size:
            self._put(int(np.argmin(self.tokens)), example, begin)
        while self.tokens.all() or self.tokens.sum() > WAITING_TOKENS:
            yield self._fill(room)

    def finish(self) -> Iterator[tuple[int, list]]:
        """Place what still waits.  The last tokens go into sequences whose lengths are powers
        of two, which need no padding."""
        while left := int(self.tokens.sum()):
            room = self.limits.tokens
            yield self._fill(room if self.whole or left >= room else 1 << (left.bit_length() - 1))

    def _fill(self, size: int) -> tuple[int, list]:
        limits, pieces = self.limits, []
        tokens, learned, segments = size, limits.learned, limits.segments
        while tokens and segments and self.tokens.any():
            waiting = self.tokens > 0
            fits = waiting & (self.tokens <= tokens) & (self.learned <= learned)
            if segments == 1 and not self.whole:
                fits &= self.tokens == tokens  # the last segment should fill the sequence
            cut = not fits.any()
            if cut and self.whole and pieces:
                break
            # Every example takes one segment, so that term is the same for all.
            worth = self.tokens * (tokens / limits.tokens ** 2) + self.learned * (learned / limits.learned ** 2)
            slot = int(np.argmax(np.where(waiting if cut else fits, worth, -1.0)))
            example, begin = self.examples[slot], int(self.begin[slot])
            end = min(begin + min(int(self.tokens[slot]), tokens), max(begin, example[2]) + learned)
            if end == begin:
                break
            pieces.append((example, begin, end))
            tokens, segments = tokens - (end - begin), segments - 1
            learned -= max(0, end - max(begin, example[2]))
            self._put(slot, example, end)
        return (limits.tokens if tokens else size), pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), whole: bool = False,
         prompt: Column | None = None) -> DataFrame:
    """Sequences of the token ids of all documents (``doc_id``, ``text``).

    ``tokenizer`` is a JSON file that all executors can read, of a tokenizer that drops white
    space.  For instruction data ``prompt`` is what stands before the text and bears no loss,
    and ``whole`` keeps examples in one piece.  ``end_id`` follows every text, so a null or
    empty one is that id alone.  Rows without an id and repeated rows are packed like any other,
    other columns are left out, and an empty table gives no sequences.

    A row is a sequence: its ids as little-endian unsigned 32-bit integers, ``size``, the length
    that it is padded to, and its pieces in order, each with its place in its document
    (``start``) and in the sequence (``offset``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(tokenizer), Packer(limits, whole)
        number, end = TaskContext.get().partitionId() << 33, np.array([end_id], dtype="<u4")

        def filled() -> Iterator[tuple[int, list]]:
            for batch in batches:
                prompts = encoder.encode(batch["prompt"])
                for doc_id, before, own in zip(batch["doc_id"].to_pylist(), prompts, encoder.encode(batch["text"])):
                    yield from packer.add((doc_id, np.concatenate((before, own, end)).astype("<u4"), len(before)))
            yield from packer.finish()

        rows = []
        for size, pieces in filled():
            offset, found = 0, []
            for (doc_id, ids, learned_from), a, b in pieces:
                found.append({"doc_id": doc_id, "start": a, "length": b - a, "offset": offset, "doc_tokens": len(ids),
                              "learned": max(0, b - max(a, learned_from))})
                offset += b - a
            rows.append({"sequence_id": number, "size": size, "pieces": found,
                         "ids": b"".join(ids[a:b].tobytes() for (_, ids, _), a, b in pieces)})
            number += 1
            if len(rows) == 256:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    before = F.lit(None) if prompt is None else prompt
    return docs.select(F.col("doc_id").cast("long"), before.cast("string").alias("prompt"), "text").mapInArrow(run, SEQUENCES)


def pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of each sequence, with the checksum of its ids."""
    with_sum = F.transform("pieces", lambda p: p.withField(
        "ids_crc32", F.crc32(F.substring("ids", p["offset"].cast("int") * 4 + 1, p["length"].cast("int") * 4))))
    return sequences.select("sequence_id", "size", F.inline(with_sum))
