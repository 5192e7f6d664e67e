"""Clean a corpus for language-model training, stage by stage.

Toxic documents and those that fail the quality rules go, one document of each group of near
duplicates stays, documents that hold benchmark text go, and what is left is encoded.  Each
stage reads what the one before it wrote, so a run that was interrupted loses one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterflow.llm import ngram_join, piece_lattice, quality_rules, suffix_arrays, toxicity
from letterflow.session import new_work_dir
from letterflow.sources.tables import table_path

PIECES = "piece_bpe_32k.model"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return model.score(docs).where("toxicity < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard policy."""
    return quality_rules.ledger(docs).where(quality_rules.passes(quality_rules.STANDARD)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id stay."""
    surplus = ngram_join.classes(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth stands in the benchmark."""
    found = suffix_arrays.find(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    hit = suffix_arrays.hit_words(F.col("matches"))
    return found.where(~suffix_arrays.contaminated(F.col("n_words"), hit)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return piece_lattice.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
