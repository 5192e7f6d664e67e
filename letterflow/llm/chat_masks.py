"""Chat conversations as token ids with a loss mask that fits the turns exactly.

A conversation is rendered as ``M role M text M role M text … M`` where ``M`` is a special
token of the tokenizer, so no token reaches over the edge of a turn.  Where a role or text
itself holds the opening of a special token, a backslash is put into it, and taken out
when the conversation is read.  The whole conversation is encoded once with offsets, and
the tokens of the turns to learn are found by binary search in the sorted offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARK = "<|endoftext|>"

FORMATTED = ("conv_id long, text string, ids array<int>, starts array<int>, ends array<int>, "
             "loss array<struct<first: int, end: int>>")
#: Characters of conversations that are encoded or read at a time; a longer one is alone.
CHUNK_CHARS = 1 << 18
READ = "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, n_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each turn's text in it."""
    parts, spans, at = [MARK], [], len(MARK)
    for role, text in turns:
        role, text = escape(role), escape(text)
        begin = at + len(role) + len(MARK)
        spans.append((begin, begin + len(text)))
        parts += [role, MARK, text, MARK]
        at = begin + len(text) + len(MARK)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    parts = [unescape(p) for p in text.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """First and end token of each span that isn't empty; tokens and spans are sorted."""
    found = np.array([s for s in spans if s[1] > s[0]], dtype=np.int64).reshape(-1, 2)
    return np.stack((np.searchsorted(ends, found[:, 0], side="right"), np.searchsorted(starts, found[:, 1])), axis=1)


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Rows to take together, so that what is held doesn't depend on the batch."""
    total, first = np.concatenate(([0], np.cumsum(sizes))), 0
    while first < len(sizes):
        end = max(first + 1, int(np.searchsorted(total, total[first] + CHUNK_CHARS, side="right")) - 1)
        yield first, end
        first = end


@cache
def _tokenizer(path: str) -> Tokenizer:
    """One tokenizer for all tasks of a worker process."""
    return Tokenizer.from_file(path)


def format(conversations: DataFrame, tokenizer: str, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id`` from rows ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, nulls first; equal ones by role and text.  A null role or
    text counts as empty, and rows without a ``conv_id`` form one conversation.  ``loss``
    gives the first and end token of every text, if not empty, whose role is in ``learn``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pair = _tokenizer(tokenizer), pa.struct([("first", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            texts = batch["turns"].flatten().field("text")
            chars = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))))
            offsets = batch["turns"].offsets.to_numpy() - batch["turns"].offsets[0].as_py()
            for first, end in _chunks(np.diff(chars[offsets])):
                rows = batch.slice(first, end - first).to_pylist()
                turns = [[(t["role"], t["text"]) for t in r["turns"]] for r in rows]
                rendered = [render(t) for t in turns]
                found = encoder.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                places = [np.array(e.offsets, dtype=np.int32).reshape(-1, 2) for e in found]
                loss = [mask(p[:, 0], p[:, 1], [s for s, (role, _) in zip(spans, t) if role in learn])
                        for p, (_, spans), t in zip(places, rendered, turns)]
                sizes = np.cumsum([0] + [len(p) for p in places]).astype(np.int32)
                runs, places = np.concatenate(loss), np.concatenate(places)
                lists = lambda cuts, values: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["conv_id"] for r in rows], pa.int64()), pa.array([text for text, _ in rendered]),
                    lists(sizes, pa.array(np.concatenate([np.array(e.ids, dtype=np.int32) for e in found]))),
                    lists(sizes, pa.array(places[:, 0].copy())), lists(sizes, pa.array(places[:, 1].copy())),
                    lists(np.cumsum([0] + [len(x) for x in loss]), pa.StructArray.from_arrays(
                        [pa.array(runs[:, i], pa.int32()) for i in (0, 1)], fields=list(pair)))],
                    names=["conv_id", "text", "ids", "starts", "ends", "loss"])

    return grouped.mapInArrow(run, FORMATTED)


def read(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts of formatted conversations, as they were before."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("learned", pa.list_(pa.string())), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in _chunks(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)):
                rows = []
                for r in batch.slice(first, end - first).to_pylist():
                    text = r["text"]
                    rows.append({"conv_id": r["conv_id"], "n_chars": len(text),
                                 "learned": [unescape(text[s["begin"]:s["end"]]) for s in r["spans"]],
                                 "turns": [{"role": a, "text": b} for a, b in parse(text)]})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # Only the characters at the edges of the mask are needed, not those of every token.
    spans = F.transform("loss", lambda x: F.struct(
        F.col("starts")[x["first"]].alias("begin"), F.col("ends")[x["end"] - 1].alias("end")))
    return formatted.select("conv_id", "text", spans.alias("spans")).mapInArrow(run, READ)
