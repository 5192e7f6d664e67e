"""Training sequences against their limits and the ids that the tokenizer itself gives."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from letterflow.llm import vector_packing
from letterflow.llm.vector_packing import Limits, Packer
from pyspark.sql import functions as F

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("limits", [Limits(), Limits(64, 4, 40), Limits(4096, 16, 2000)])
def test_every_token_is_placed_once_and_limits_hold(limits, whole):
    random, packer = np.random.default_rng(7), Packer(limits, whole)
    sizes = np.exp(random.normal(4.5, 1.5, 1500)).astype(int) + 1
    examples = [(i, np.arange(n), min(int(n), 20)) for i, n in enumerate(sizes)]
    sequences = [s for e in examples for s in packer.add(e)] + list(packer.finish())
    places = {}
    for size, pieces in sequences:
        assert 0 < len(pieces) <= limits.segments
        filled = sum(b - a for _, a, b in pieces)
        assert filled <= size and (size == limits.tokens or size == filled)
        assert sum(max(0, b - max(a, e[2])) for e, a, b in pieces) <= limits.learned
        for e, a, b in pieces:
            places.setdefault(e[0], []).append((a, b))
    for i, ids, learned_from in examples:
        own = sorted(places[i])
        assert [a for a, _ in own] == [0] + [b for _, b in own[:-1]] and own[-1][1] == len(ids)
        if whole and len(ids) <= limits.tokens and len(ids) - learned_from <= limits.learned:
            assert len(own) == 1


def test_documents_leave_no_padding():
    packer = Packer(Limits())
    sizes = np.random.default_rng(8).integers(1, 9000, 800)
    sequences = [s for i, n in enumerate(sizes) for s in packer.add((i, np.arange(n), 0))] + list(packer.finish())
    assert sum(s for s, _ in sequences) == sizes.sum()


@needs_tokenizers
def test_pieces_hold_the_tokenizers_own_ids(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = [None, "", "One two, three.", "İstanbul 12.5% it's", "word " * 9000, "One two, three."]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (2, "One two, three.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    found = vector_packing.pieces(vector_packing.pack(docs, path, 2)).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t, _ in rows]
    assert sum(r.length for r in found) == sum(len(ids) for _, ids in expected)
    for r in found:
        ids = next(ids for d, ids in expected if d == r.doc_id)
        part = np.array(ids[r.start:r.start + r.length], dtype="<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(part.tobytes()))
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert sequences.setdefault(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] += r.length
    assert vector_packing.pack(docs.limit(0), path, 2).count() == 0


@needs_tokenizers
def test_prompts_bear_no_loss(spark):
    # Made-up instruction data: a question and its answer.
    docs = spark.createDataFrame([(1, "two words", "a question of six words ?"), (2, "yes", None)], "doc_id long, text string, q string")
    found = vector_packing.pieces(vector_packing.pack(
        docs, f"{TOKENIZERS}/word_bpe_49k.json", 2, Limits(16, 2, 4), whole=True, prompt=F.col("q")))
    assert {r.doc_id: r.doc_tokens - r.learned for r in found.collect()} == {1: 6, 2: 0}
