"""URL filtering with a short rule list and mined association rules.

A curated list judges the URLs it covers: a rule such as ``example.com/en/`` fits the
host, all its subdomains and every path that starts with the rule's; the longest rule
wins.  For the rest, FP-growth mines which combinations of URL tokens go with a label.
Rules below a support or confidence are dropped, the others are kept in an inverted
index under their rarest token, so a URL meets only rules with which it shares one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label="


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    empty for null and for a text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule of a short list as ``struct<rule, verdict>``, or null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                     ).otherwise(out)
    return out


def tokens(url: Column) -> Column:
    """Distinct letter runs of the host, the path and the query's keys, each marked with
    its part: ``h:``, ``p:`` or ``q:``.  Numbers and values say little about a site."""
    keys = F.regexp_replace(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1), "=[^&]*", "")
    runs = lambda text, part: F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), F.lit(0)), lambda t: F.concat(F.lit(part), t))
    return F.array_distinct(F.concat(runs(host(url), "h:"), runs(path(url), "p:"), runs(keys, "q:")))


def mine(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``(token, tokens, label, confidence, support)`` from ``(url, label)`` rows.

    ``token`` is the rarest of ``tokens`` and serves as the index key.  Rows without a
    label are left out; without any labelled row there are no rules."""
    baskets = labelled.where("label is not null").select(
        F.array_append(tokens(F.col("url")), F.concat(F.lit(LABEL), "label")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    found = model.associationRules.where(F.col("consequent")[0].startswith(LABEL)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(LABEL) + 1, 1 << 20).alias("label"),
        "confidence", "support")
    return (found.withColumn("token", F.explode("tokens")).join(single, "token")
            .groupBy("tokens", "label", "confidence", "support")
            .agg(F.min_by("token", F.struct("freq", "token")).alias("token")))


def apply(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, label)`` of the most confident mined rule for every distinct URL that one fits."""
    keyed = urls.select("url").where("url is not null").distinct().withColumn("has", tokens(F.col("url")))
    fitting = keyed.withColumn("token", F.explode("has")).join(rules, "token").where(
        F.size(F.array_except("tokens", "has")) == 0)
    best = F.max(F.struct("confidence", "support", F.size("tokens").alias("size"), "label"))
    return fitting.groupBy("url").agg(best["label"].alias("label"))


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame, default: str = "allow",
          **thresholds: float) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    Listed rules decide where one fits.  Elsewhere the association rules mined from
    ``labelled`` (``url``, ``label``) do; where none fits either, and for null URLs, the
    verdict is ``default``.  Columns of the same names are replaced."""
    url = F.col("url")
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(url), "path": path(url)})
    judged = judged.withColumn("__listed", listed(rules, F.col("host"), F.col("path")))
    learned = apply(judged.where("__listed is null"), mine(labelled, **thresholds))
    return judged.join(learned.withColumnRenamed("label", "__learned"), "url", "left").withColumns({
        "rule": F.col("__listed.rule"),
        "verdict": F.coalesce("__listed.verdict", "__learned", F.lit(default)),
    }).drop("__listed", "__learned")
