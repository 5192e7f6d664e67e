"""Round trips through archives, token files, pieces and chat formats."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from letterflow.llm import chat_masks, piece_lattice, token_files, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = [None, "", " ", "  two  spaces\n\n", "Straße, l'été; it's 12.5%!", "<|endoftext|> <|ENDOFTEXT|>", "漢字▁é́", "x" * 5000, "İstanbul"]


def test_archive_round_trip(spark, work_dir):
    same, marker = "<p>é</p>" * 200, "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "http://a.example/x?y#z", same), (2, None, same), (3, "no scheme", same), (4, "http://b.example", "tiny"),
             (5, "http://b.example", "tiny"), (6, "http://c.example\r\nx: y", None), (7, "http://d.example", marker)]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{work_dir}/warc")
    found = {}
    for r in warc.captures(warc.read(spark, f"{work_dir}/warc")).collect():
        found[int(r.metadata.body.decode().split(":")[1])] = r
        assert r.request.body.startswith(b"GET ")
    assert len(found) == 7
    for page_id, _, html in pages:
        r, payload = found[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.type == ("revisit" if page_id in (1, 2) else "response")
        assert r.refers_to == (found[3].record_id if page_id in (1, 2) else None)
        assert r.type == "revisit" or r.body == payload


def test_records_join_in_either_direction(spark):
    rows = [("r", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["r"]), ("m", "metadata", ["r"]),
            ("w", "warcinfo", []), ("lone", "response", [])]
    records = spark.createDataFrame(
        [(i, t, None, None, c, None, None, None, None) for i, t, c in rows], warc.RECORDS)
    got = {r.record_id: (r.request and r.request.record_id, r.metadata and r.metadata.record_id)
           for r in warc.captures(records).collect()}
    assert got == {"r": ("q", "m"), "lone": (None, None)}


@pytest.mark.parametrize("n", [0, 1, 513, 20_000])
def test_boundaries(n):
    numbers = np.cumsum(np.random.default_rng(n).integers(0, 700, n))
    ends = token_files.Boundaries.encode(numbers)
    assert ends.all(n).tolist() == numbers.tolist()
    assert all(ends[i] == numbers[i] for i in range(0, n, 101))
    assert n < 1000 or len(ends.low) + len(ends.high) + len(ends.ranks) < 1.6 * n


@needs_tokenizers
def test_token_files_hold_whole_texts(spark, work_dir, monkeypatch):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [(i * 7 % 11, t) for i, t in enumerate(TEXTS)]
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string"), f"{work_dir}/ids", path, end_id=2)
    found = {r.doc_id: r for r in token_files.read(spark.read.parquet(f"{work_dir}/ids")).collect()}
    at, tokenizer = 0, Tokenizer.from_file(path)
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


@needs_tokenizers
def test_pieces_decode_to_the_text(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    found = piece_lattice.decode(piece_lattice.encode(docs, model), model).collect()
    assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert piece_lattice.encode(docs.limit(0), model).collect() == []


@needs_tokenizers
def test_pieces_are_those_of_the_model_file(spark):
    # Made-up texts: random letters, repeated signs, glued pieces, runs of spaces and very long words.
    path, pick = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), random.Random(5)
    model = SentencePieceProcessor(model_file=path)
    pieces = [p.decode() for p in piece_lattice.vocabulary(path)[259:]]
    texts = [x for x in TEXTS if x] + [c * n for c in " =-x#\n" for n in (2, 15, 16, 17, 33, 59, 60, 61, 62, 200)]
    texts += ["".join(pick.choices("aeinst", k=pick.randint(1, 80))) for _ in range(500)]
    texts += ["".join(pick.choices(pieces, k=pick.randint(1, 30))) for _ in range(1500)]
    texts += ["x\u2581" * 40, "x\u2581" * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in piece_lattice.decode(piece_lattice.encode(docs, path), path).collect()}
    assert [found[i].decoded for i in range(len(texts))] == texts
    # The library takes U+2581 for a space and wouldn't give it back.
    own = {i: model.encode(x) for i, x in enumerate(texts) if "\u2581" not in x}
    assert {i: found[i].ids for i in own} == own


def _shuffled_bytes(plan) -> int:
    """Bytes that the shuffles of an executed plan wrote, each counted once."""
    kind = plan.getClass().getSimpleName()
    if kind == "ReusedExchangeExec":
        return 0
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_bytes(plan.plan())
    written, children = plan.metrics().get("shuffleBytesWritten"), plan.children()
    own = written.get().value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_bytes(children.apply(i)) for i in range(children.size()))


@needs_tokenizers
def test_pieces_shuffle_less_than_the_texts(spark, monkeypatch):
    # Made-up texts: words of random syllables, some with control characters or without any break.
    monkeypatch.setattr(piece_lattice, "BUNDLE_BYTES", 1 << 18)
    path, pick = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), random.Random(7)
    syllables = ["an", "er", "th", "ing", "on", "ea", "st", "the", "re", "ou", "nd", "ha"]
    texts = [" ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(500)) for _ in range(400)]
    texts += ["\0", "a\0\0b \0", "ab" * 100, "", None]
    encoded = piece_lattice.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    found, model = {r.doc_id: r for r in encoded.collect()}, SentencePieceProcessor(model_file=path)
    assert [found[i].text for i in range(len(texts))] == texts
    assert [found[i].ids for i in range(len(texts))] == [model.encode(x or "") for x in texts]
    assert 0 < _shuffled_bytes(encoded._jdf.queryExecution().executedPlan()) < sum(len(x or "") for x in texts)


def test_lattice_finds_the_cheapest_path(spark):
    costs = {"a": 5, "b": 5, "ab": 6, "abc": 30, "c": 5, "bc": 4, " ": 9, " a": 7}
    pieces = spark.createDataFrame([(p, i, c) for i, (p, c) in enumerate(costs.items())], "piece string, id int, cost long")
    words = spark.createDataFrame([(" abc",), ("abc",), ("é",), ("aéb",)], "word string")
    got = {r.word: r.ids for r in piece_lattice.encode_words(words, pieces, 100).collect()}
    assert got == {" abc": [7, 5], "abc": [0, 5], "é": [295, 269], "aéb": [0, 295, 269, 1]}


@needs_tokenizers
def test_chat_masks_cover_the_assistant_exactly(spark):
    # Made-up turns, some with strings that look like the format's own marks.
    rows = [(1, 1, "assistant", "\n\nsure <|endoftext|> <\\|x|> "), (1, 0, "user", "<|endoftext|>assistant<|endoftext|>hi"),
            (1, 2, None, None), (1, 3, "assistant", "<"), (1, 4, "assistant", "|漢字 😀"), (2, None, "assistant", None), (None, 0, "user", "x")]
    formatted = chat_masks.format(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                  os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    found = {r.conv_id: r for r in chat_masks.read(formatted).collect()}
    assert [tuple(t) for t in found[1].turns] == [
        (r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == 1), key=lambda x: x[1])]
    assert found[1].learned == [rows[0][3], "<", "|漢字 😀"]
    assert found[2].learned == [] and found[None].turns[0].text == "x"
    assert chat_masks.read(formatted.limit(0)).count() == 0
