"""Shards, URL verdicts and toxicity scores."""

from pyspark.sql import functions as F

from letterflow.llm import hilbert_shards, toxicity, url_rules


def test_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[F.floor(F.col("id") / 8 ** i).alias(c) % 8 for i, c in enumerate("xyz")]).toDF("x", "y", "z")
    path = cells.withColumn("at", hilbert_shards.curve_index([F.col(c) for c in "xyz"], 3)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_without_gaps(spark):
    # A third of the rows is alike; some have no values at all.
    rows = [(i, None if i % 10 == 0 else "big" if i % 3 == 0 else f"s{i % 17}", i % 3 and i, 1) for i in range(997)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, shard int")
    got = hilbert_shards.assign(docs, ["source", "size"], 40, ["doc_id"]).groupBy("shard").agg(
        F.count("*").alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d")).collect()
    assert len(got) == 40 and {r.n for r in got} == {24, 25}
    assert all((r.first, r.last, r.d) == (0, r.n - 1, r.n) for r in got)
    assert hilbert_shards.assign(docs.limit(0), ["source", "size"], 40, ["doc_id"]).collect() == []


def test_longest_listed_rule_wins_and_mined_rules_judge_the_rest(spark):
    rules = [url_rules.Rule("com", "/", "allow"), url_rules.Rule("a.com", "/x/", "block")]
    # Made-up addresses; hosts with "bets" are the examples to block.
    labelled = spark.createDataFrame(
        [(f"http://free-bets{i % 9}.org/win/{i}", "block") for i in range(60)]
        + [(f"http://news.org/page/{i}", "allow") for i in range(90)] + [(None, None)], "url string, label string")
    urls = {"http://b.A.com/x/1": "block", "http://ba.com/x/1": "allow", "http://a.com?x": "allow", "a.com/x/": "allow",
            None: "allow", "https://bets.net/free/?q=1": "block", "http://news.net": "allow"}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, verdict string")
    got = url_rules.judge(pages, rules, labelled)
    assert got.count() == 14 and {r.url: r.verdict for r in got.collect()} == urls
    assert url_rules.judge(pages, rules, labelled.limit(0)).where("verdict = 'block'").count() == 2


def test_toxic_texts_score_higher(spark):
    # Made-up insults between neutral words.
    text = lambda i: " ".join(["calm", "words", f"n{i % 13}", "you", "rotter" if i % 3 == 0 else "friend"] * (1 + i % 4))
    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.fit(docs, labels).score(docs).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(200, 300) if i % 3 == 0) >= 0.5 > max(scores[i] for i in range(200, 300) if i % 3)
    constant = toxicity.fit(docs, labels.limit(0)).score(docs)
    assert {r.toxicity for r in constant.collect()} == {0.0}
