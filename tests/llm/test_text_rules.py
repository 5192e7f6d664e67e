"""Quality ledger, contamination and near duplicates against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from letterflow.llm import ngram_join, quality_rules, suffix_arrays

SPACE = " \t\n\x0b\x0c\r"


def texts():
    """Made-up texts: null, empty, white space, repeats, symbols, other scripts, a very long one."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(["ta", "ri", "Mo", "é", "ß", "漢"]) for _ in range(pick.randint(1, 4)))
    base = [word() for _ in range(400)]
    out = [None, "", " \n\t ", "one", "a b c", "A B C", "a b c a b c a b c", "x\nx\n\nx\ny", "# $ % ok\x0bok",
           " ".join(base), " ".join(base), " ".join(base[:390] + ["other"]), "\n".join(base) * 300]
    return out + [" ".join(pick.choice(base) for _ in range(pick.randint(1, 90))) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, measured string")


def test_measurements_match_a_plain_count(docs):
    for row in quality_rules.ledger(docs.drop("measured")).collect():
        text, m = row.text or "", row.measured
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
        assert m.n_words == len(words) and m.word_chars == sum(len(w.decode()) for w in words)
        assert m.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert m.n_dup_lines == len(lines) - len(set(lines)) and m.n_repeat_words == len(repeated)
        assert bool(row.failed_bits & 1) == (len(words) < 50)


def test_policies_and_ablations_read_only_the_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_bits long")
    assert ledger.where(quality_rules.passes(quality_rules.BASE)).count() == 2
    got = {r.rule: (r.n_kept, r.n_failed, r.n_saved) for r in quality_rules.ablations(ledger, [quality_rules.BASE]).collect()}
    assert got == {"few_words": (2, 3, 2), "repeated_windows": (2, 1, 0)}
    assert quality_rules.ablations(ledger.limit(0), [quality_rules.BASE]).collect() == []


def near_duplicate_ids(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_classes_match_all_pairs(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.classes(docs).collect()}
    assert got == near_duplicate_ids(list(enumerate(texts())))


def test_large_group_of_edited_copies(spark, monkeypatch):
    """Blocks of many tiles, and members that only link through others."""
    monkeypatch.setattr(ngram_join, "TILE", 16)
    pick, rows = random.Random(1), []
    base = [f"w{pick.randint(0, 999)}" for _ in range(120)]
    for i in range(70):
        words = list(base)
        for _ in range(i % 5):
            words[pick.randrange(120)] = f"n{pick.randint(0, 9999)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.classes(docs).collect()}
    assert got == near_duplicate_ids(rows)


def test_nodes_stay_in_large_blocks(spark):
    """A widely quoted shingle may be the only key that two similar texts share."""
    rows = [(i, 100, [0, *range(100 * i + 1, 100 * i + 16)], b"") for i in range(300)]
    nodes = spark.createDataFrame(rows, "node long, size long, keys array<long>, point binary")
    assert sorted((r.node, r.key) for r in ngram_join._blocks(nodes).collect()) == [(i, 0) for i in range(300)]


def test_each_pair_comes_from_one_place(spark, monkeypatch):
    """Texts that share many keys meet in many tiles, which must not multiply their pairs."""
    monkeypatch.setattr(ngram_join, "TILE", 8)
    keys = [sorted({i % 2, *range(10, 10 + i % 7), 100 + i % 5, 1000 + i}) for i in range(60)]
    nodes = spark.createDataFrame([(i, 100, k, b"") for i, k in enumerate(keys)], "node long, size long, keys array<long>, point binary")
    places, found = ngram_join._blocks(nodes).toArrow(), []
    for place in {(r["key"], r["a"], r["b"]) for r in places.select(["key", "a", "b"]).to_pylist()}:
        rows = places.filter([(r["key"], r["a"], r["b"]) == place for r in places.select(["key", "a", "b"]).to_pylist()])
        x, y = np.triu_indices(len(rows), 1)
        new, ids = ngram_join.first_met(rows, x, y), rows["node"].to_numpy()
        found += [tuple(sorted(p)) for p in zip(ids[x[new]].tolist(), ids[y[new]].tolist())]
    assert sorted(found) == [(i, j) for i in range(60) for j in range(i + 1, 60) if set(keys[i]) & set(keys[j])]


def test_giant_texts_may_link(spark):
    """Group counts that a point can't hold must not rule a link out."""
    point = np.full(ngram_join.GROUPS, ngram_join.MOST, np.uint8).tobytes()
    rows = [(i, 10_000_000 + i, bytearray(point), 7, 0, 0, i) for i in range(2)]
    blocks = spark.createDataFrame(rows, "node long, size long, point binary, key long, a int, b int, label long")
    for search in (ngram_join.central_pairs, ngram_join.tree_pairs):
        assert [tuple(r) for r in ngram_join._pairs(blocks, search, 80).collect()] == [(0, 1)]


def test_classes_without_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, ngram_join.classes(docs).collect())) == sorted([
        "Row(doc_id=None, n_shingles=1, component_id=4)", "Row(doc_id=4, n_shingles=1, component_id=4)",
        "Row(doc_id=None, n_shingles=0, component_id=None)"])
    assert ngram_join.classes(docs.limit(0)).collect() == []


def test_longest_matches(spark, monkeypatch):
    item = " ".join(f"w{i}" for i in range(20))
    short = "just four little words"
    docs = spark.createDataFrame([
        (1, "so: " + item.upper().replace(" ", ", ") + " end", 0), (2, " ".join(item.split()[2:16]) + " x " + short, 0),
        (3, " ".join(item.split()[:12]), 0), (4, None, 0), (5, "", 0)], "doc_id long, text string, matches int")
    benchmark = spark.createDataFrame([("a", item), ("b", short), ("c", None), ("d", "...")], "item_id string, text string")
    for block in (suffix_arrays.BLOCK_BYTES, 40):  # one pass, then several
        monkeypatch.setattr(suffix_arrays, "BLOCK_BYTES", block)
        found = {r.doc_id: r for r in suffix_arrays.find(docs, benchmark).collect()}
        assert [tuple(m) for m in found[1].matches] == [("a", 0, 1, 20)] and found[1].n_words == 22
        assert sorted(tuple(m) for m in found[2].matches) == [("a", 2, 0, 14), ("b", 0, 15, 4)]
        assert all(found[i].matches == [] for i in (3, 4, 5)) and found[4].n_words == 0
    hit = suffix_arrays.find(docs, benchmark).select(suffix_arrays.hit_words("matches").alias("n")).collect()
    assert sorted(r.n for r in hit) == [0, 0, 0, 18, 20]
    assert all(r.matches == [] for r in suffix_arrays.find(docs, benchmark.limit(0)).collect())


def test_points_bound_the_overlap_and_tell_long_texts_apart(spark):
    random = np.random.default_rng(5)
    words = lambda n: [f"w{i}" for i in random.integers(0, 50_000, n)]
    base = words(6000)
    texts = [base, base[:5000], base[:700] + words(5300), words(6000), words(5900), base[:900], words(40), []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sorted(ngram_join.sketches(docs, "text", 5).where("n_shingles > 0").collect(), key=lambda r: r.doc_id)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts[:-1]]
    x, y = np.triu_indices(len(rows), 1)
    most = ngram_join._Points([bytes(r.point) for r in rows]).overlaps(x, y)
    assert all(n >= len(sets[a] & sets[b]) for n, a, b in zip(most, x, y))
    sizes = np.array([r.n_shingles for r in rows])
    assert [(a, b) for a, b, ok in zip(x, y, ngram_join.may_link(most, sizes[x], sizes[y], 80)) if ok] == [(0, 1)]
