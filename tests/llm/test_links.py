"""Links between two tokenizers' tokens against a byte-by-byte comparison of whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from letterflow.llm import token_links
from letterflow.llm.token_files import byte_letters

from ..conftest import ODD

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
FILES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"


def plain(rows):
    """The statistics of all rows, from tokens of whole texts that are compared byte by byte."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {c: n for n, c in byte_letters().items()}
    held, linked = [], Counter()
    for _, text in rows:
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            ids, parts = [[], []], [[], []]
        owner = [[n for n, t in enumerate(p) for _ in t] for p in parts]
        links = sorted(set(zip(*owner)))
        ends = [set(np.cumsum([len(t) for t in p]).tolist()) for p in parts]
        groups, at = [([], [])], [0, 0]
        for end in sorted(ends[0] | ends[1]):
            for side in (0, 1):
                if end in ends[side]:
                    groups[-1][side].append(str(ids[side][at[side]]))
                    at[side] += 1
            if end in ends[0] & ends[1]:
                groups.append(([], []))
        pairs = [(ids[0][x], ids[1][y]) for x, y in links]
        linked.update(set(pairs))
        held.append((ids, groups[:-1], pairs))
    most = defaultdict(int)
    for (x, _), n in linked.items():
        most[x] = max(most[x], n)
    return [(doc_id, len(ids[0]), len(ids[1]), len(groups), len(pairs), sum(linked[p] == most[p[0]] for p in pairs),
             sum(linked[p] for p in pairs),
             hashlib.sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest() if groups else "")
            for (doc_id, _), (ids, groups, pairs) in zip(rows, held)]


def check(spark, rows, path):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string")
    found = [tuple(r) for r in token_links.statistics(docs, *FILES, path).collect()]
    assert sorted(found, key=repr) == sorted(plain(rows), key=repr)


def test_odd_texts(spark, work_dir):
    random.seed(4)
    parts = ["word", "Wörter", "it's", "  ", " ", "\n", "\t", "é", "漢字", "▁", "　", " ", "1234", "<|endoftext|>", "</s>", "<0x41>", ",", "\x00"]
    texts = [None, "", " ", "x" * 3000, "a b", "a b", "▁", " lead", "trail "] + [
        "".join(random.choices(parts, k=random.randint(1, 9))) for _ in range(1500)]
    check(spark, [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (4, "a b")], f"{work_dir}/links")


def test_documents(spark, work_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{ODD}/documents.parquet").select("doc_id", "text").limit(60).collect()]
    check(spark, rows, f"{work_dir}/links")


def test_empty_table(spark, work_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_links.statistics(docs, *FILES, f"{work_dir}/links").count() == 0


def test_alignment_of_one_text(spark):
    docs = spark.createDataFrame([(1, "unbelievable tokenizers"), (2, None)], "doc_id long, text string")
    aligned = token_links.align(docs, *FILES)
    first, second = sorted(aligned.collect())
    shared = {(x, y) for x, y, _ in first.links}
    in_groups = {(r.a, r.b) for r in token_links.group_links(aligned).where("doc_id = 1").collect()}
    assert sum(x.bytes for x in first.links) == len(" unbelievable tokenizers") and shared <= in_groups
    assert len(in_groups) == sum(g.a * g.b for g in first.groups)
    assert sum(g.a for g in first.groups) == len(first.a_ids) and sum(g.b for g in first.groups) == len(first.b_ids)
    assert second.a_ids == second.links == []


def test_products_of_sparse_matrices():
    random = np.random.default_rng(2)
    a, b = random.random((9, 14)) < 0.3, random.random((14, 6)) < 0.3
    rows = [token_links.Rows(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
    out = np.zeros((9, 6), dtype=int)
    x, y, n = rows[0].product(rows[1])
    out[x, y] = n
    assert (out == a.astype(int) @ b.astype(int)).all()
    assert (rows[0].row_sizes(rows[1]) == out.sum(axis=1)).all()
