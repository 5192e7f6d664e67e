"""Corpus jobs over a folder of tables.

Every function takes ``(spark, tables_dir)``, applies one operator of this package to
a whole table and returns the result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterflow.llm import (chat_masks, hilbert_shards, ngram_join, piece_lattice, pivot_clusters, quality_rules,
                            suffix_arrays, token_files, token_links, toxicity, url_rules, vector_packing, warc)
from letterflow.session import checkpoint_root, new_work_dir
from letterflow.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    ledger = quality_rules.ledger(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "measured.*", (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"), "failed_bits")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, cut along a Hilbert curve
    through language, source and size."""
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")).checkpoint()
    placed = hilbert_shards.assign(rows, ["lang", "source", "size"], 40, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [
    url_rules.Rule("com", "/", "allow"), url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"), url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
]

#: Words in a host name that mark a page as an example of what to block.
BLOCKED_HOST_WORDS = r"(^|[.-])(adult|bets|casino|pills|spam|track)($|[.-])"


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    labelled = pages.select("url", F.when(
        url_rules.host(F.col("url")).rlike(BLOCKED_HOST_WORDS), "block").otherwise("allow").alias("label"))
    return url_rules.judge(pages, URL_RULES, labelled).select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands verbatim in the benchmark."""
    found = suffix_arrays.find(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                               _table(spark, tables_dir, "benchmark"), keep_text=False)
    items = F.array_sort(F.array_distinct("matches.item_id"))
    n_words, n_hit = F.col("n_words"), F.col("n_hit")
    return found.withColumn("n_hit", suffix_arrays.hit_words(F.col("matches"))).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        suffix_arrays.contaminated(n_words, n_hit).alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is kept out of the training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.fit(docs, _table(spark, tables_dir, "labels"), ~held_out).score(docs)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token files."""
    path = new_work_dir(spark, "token-ids")
    token_files.write(_table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read(spark.read.parquet(path)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it is found again in the written web archives."""
    path = new_work_dir(spark, "warc")
    warc.write(_table(spark, tables_dir, "pages"), path)
    page_id = F.regexp_extract(F.col("metadata.body").cast("string"), r"pageId: (-?\d+)", 1)
    records = warc.read(spark, path, bodies=False).checkpoint()
    found = warc.captures(records).withColumn("page_id", page_id.try_cast("long"))
    # Responses look themselves up, so that they don't all meet under a null key.
    kept = found.where("type = 'response'").select(F.col("record_id").alias("kept"), F.col("page_id").alias("original"))
    return found.join(kept, F.coalesce("refers_to", "record_id") == F.col("kept"), "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("original")).alias("refers_to"))


def chat_masks_read_back(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of what its loss mask covers, from the written ids."""
    spark = conversations.sparkSession
    path = new_work_dir(spark, "chat")
    chat_masks.format(conversations, _tokenizer("byte_bpe_50k.json")).write.parquet(path)
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return chat_masks.read(spark.read.parquet(path)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = piece_lattice.decode(piece_lattice.encode(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return ngram_join.classes(_table(spark, tables_dir, "documents"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 4,096 tokens."""
    sequences = vector_packing.pack(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return vector_packing.pieces(sequences).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "size")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the spread of the clusters."""
    found = pivot_clusters.fit(_table(spark, tables_dir, "embeddings"), new_work_dir(spark, "clusters"))
    path = new_work_dir(spark, "cluster-distances")
    found.vectors.write.parquet(path)
    vectors = spark.read.schema(found.vectors.schema).parquet(path)
    spread = {r.cluster: r.spread for r in vectors.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    clusters = spark.createDataFrame(  # one row per cluster
        [(i, spread.get(i, 0), sum(spread.values()), pivot_clusters.digest(c)) for i, c in enumerate(found.centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document."""
    return token_links.statistics(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                  _tokenizer("piece_bpe_32k.model"), new_work_dir(spark, "token-links"))
