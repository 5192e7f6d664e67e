"""Toxicity scores from boosted trees over a few dense features.

The features of a text are how densely it uses words that mark toxic examples, how often
such a word stands near a second-person pronoun, and its rates of capitals, exclamation
and question marks and obfuscated words (a letter, then a digit or symbol, then a letter).
The lexicon is counted from labelled rows, gradient-boosted trees are fitted on most of
them, and an isotonic regression on the rest turns the trees' output into a probability.
Neither labels nor any column but the text enter a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterflow.llm.word_hashes import alphanumeric_words, slices
from letterflow.session import checkpoint_root

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NEAR = 5
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi",
                 "vous", "votre", "ti", "usted", "ustedes", "su")


def _hashes(words: list[str]) -> np.ndarray:
    found = [alphanumeric_words(data, offsets)[0] for _, _, data, offsets in slices(pa.array(words, pa.string()))]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))


def _isin(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _features(texts: pa.Array, lexicon: np.ndarray, pronouns: np.ndarray) -> Iterator[np.ndarray]:
    """One matrix of features per slice, a row for every text."""
    for first, end, data, offsets in slices(texts):
        hashes, at = alphanumeric_words(data, offsets)
        sums = lambda flags, cuts: np.diff(np.concatenate(([0], np.cumsum(flags)))[cuts])
        toxic, addressed = _isin(hashes, lexicon), np.flatnonzero(_isin(hashes, pronouns))
        near, marked = np.zeros(len(hashes), dtype=bool), np.flatnonzero(toxic)
        if len(addressed):
            after = np.searchsorted(addressed, marked)
            gap = np.minimum(np.abs(addressed[np.minimum(after, len(addressed) - 1)] - marked),
                             np.abs(addressed[np.maximum(after - 1, 0)] - marked))
            near[marked[gap <= NEAR]] = True
        upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        letter, odd = upper | lower | (data >= 128), np.isin(data, np.frombuffer(b"0134578@$*#!", np.uint8))
        hidden = np.zeros(len(data), dtype=bool)
        hidden[1:-1] = letter[:-2] & odd[1:-1] & letter[2:]
        n_words, n_bytes = np.maximum(np.diff(at), 1), np.maximum(np.diff(offsets), 1)
        n_toxic = sums(toxic, at)
        yield np.stack([
            np.minimum(n_toxic, 20), 100 * n_toxic / n_words, 100 * sums(near, at) / n_words,
            100 * sums(upper, offsets) / n_bytes, 100 * sums(np.isin(data, (33, 63)), offsets) / n_bytes,
            100 * sums(hidden, offsets) / n_words, np.log1p(np.diff(at))], axis=1)


def with_features(docs: DataFrame, lexicon: list[str], text: str = "text", into: str = "__features") -> DataFrame:
    hashes, pronouns = _hashes(lexicon), _hashes(list(SECOND_PERSON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate([np.zeros((0, 7)), *_features(batch[text], hashes, pronouns)])
            column = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, 7, dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(into, T.ArrayType(T.DoubleType()))]))


def learn_lexicon(labelled: DataFrame, min_toxic: int = 5, min_share: float = 0.5, size: int = 2000) -> list[str]:
    """Words that stand in ``min_toxic`` toxic texts or more and of whose texts ``min_share``
    or more are toxic: the ``size`` most frequent ones."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.explode(F.array_distinct(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))))
    counts = labelled.select("toxic", words.alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    found = counts.where((F.col("toxic") >= min_toxic) & (F.col("toxic") >= min_share * F.col("n")))
    return [r["word"] for r in found.orderBy(F.desc("toxic"), "word").limit(size).collect()]


class Model:
    """Lexicon, trees and calibration; without examples of both classes, a constant."""

    def __init__(self, lexicon: list[str], trees=None, calibration=None, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``toxicity`` (0 to 1) to every row; null and empty texts get a score too.
        An existing column of this name is replaced."""
        docs = docs.drop("toxicity")
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.constant))
        scored = self.calibration.transform(_raw(self.trees, with_features(docs, self.lexicon, text)))
        # The steps of the calibration keep their order inside through a small share of the raw value.
        value = 0.99 * F.col("__calibrated") + 0.01 * F.col("__raw")
        return scored.select(*[f"`{c}`" for c in docs.columns], F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def _raw(trees, docs: DataFrame) -> DataFrame:
    scored = trees.transform(docs.withColumn("__vector", array_to_vector("__features")))
    return scored.withColumn("__raw", vector_to_array("__probability")[1])


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 20_000) -> Model:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    ``usable`` limits the label rows.  At most about ``max_rows`` of them are used, chosen by
    a hash of ``doc_id``; they are the only thing here that doesn't grow with the corpus."""
    checkpoint_root(docs.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id is not null and toxic is not null")
    labels = labels.where(usable) if usable is not None else labels
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = max_rows / max(labels.count(), max_rows)
    chosen = labels.where(draw < int(share * (1 << 30))).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, n):
        return Model([], constant=toxic / max(n, 1))
    lexicon = learn_lexicon(rows)
    # Trees and calibration see the rows in one fixed order, so that a second fit gives the same model.
    prepared = with_features(rows, lexicon).select(
        "doc_id", F.col("toxic").cast("double"), "__features", (F.pmod(draw, F.lit(4)) == 0).alias("held"),
        array_to_vector("__features").alias("__vector")).repartition(4, "doc_id").sortWithinPartitions(
            "doc_id", "__features").checkpoint()
    trees = GBTClassifier(featuresCol="__vector", labelCol="toxic", predictionCol="__class", maxIter=15,
                          maxDepth=3, minInstancesPerNode=10, stepSize=0.3, seed=7)
    trees = trees.setRawPredictionCol("__margin").setProbabilityCol("__probability")
    used, held = prepared.where("not held"), prepared.where("held")
    if used.select("toxic").distinct().count() < 2 or held.isEmpty():
        used = held = prepared
    trees = trees.fit(used)
    calibration = IsotonicRegression(featuresCol="__raw", labelCol="toxic", predictionCol="__calibrated")
    return Model(lexicon, trees, calibration.fit(_raw(trees, held.drop("__vector"))))
