"""Quality rules kept as a ledger of failure bits.

:func:`measure` takes every measurement of a text once and :func:`ledger` turns them
into one bit per rule.  A :class:`Policy` is then only a named, versioned bit mask:
judging a corpus under another policy, or asking what a single rule costs
(:func:`ablations`), reads the ledger and never the texts again.

Words are runs without ASCII white space.  A null text has no words, so it fails
``few_words``; its measurements are zero.  Everything is built-in SQL functions, one
row at a time without a shuffle; only ``ablations`` aggregates, and there rows are
first counted by their bits, so the shuffle carries at most one row per bit pattern
and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterflow.llm.expressions import given

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[^#*$%&|<>]+"


def _repeated_window_words(words: Column, size: int = 3) -> Column:
    """Words inside runs of ``size`` words that occur twice or more in the text."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    # Few repeated runs are looked up one by one; many are found by sorting with their places.
    places = lambda found, repeated: F.when(
        F.size(repeated) <= 16,
        F.filter(F.sequence(F.lit(0), F.size(found) - 1),
                 lambda i: F.array_contains(repeated, F.get(found, i)))
    ).otherwise(given(
        F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce((F.get(s, j - 1)["h"] == x["h"]), F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"]))))
    # Neighbouring runs overlap: each adds the words that the one before lacks.
    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"),
                                (acc["n"] + F.least(F.lit(size), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    repeats = lambda s: F.array_distinct(F.filter(s, lambda h, j: h == F.get(s, j - 1)))
    return F.when(F.size(words) > size, given(hashes, lambda found: given(
        given(F.sort_array(found), repeats),
        lambda repeated: F.when(F.size(repeated) == 0, 0).otherwise(
            covered(places(found, repeated)))))).otherwise(0)


def measure(docs: DataFrame, text: str = "text", into: str = "measured") -> DataFrame:
    """Add a struct of measurements of the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows that occur more than once) and
    ``n_shouts`` (words that end in two exclamation marks or more)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.btrim(whole, F.lit(SPACES)), f"[{SPACES}]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    count = lambda value, name: F.coalesce(value, F.lit(0)).cast("long").alias(name)
    of_words = lambda words: F.struct(
        count(F.size(words), "n_words"),
        count(F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w)), "word_chars"),
        count(_repeated_window_words(words), "n_repeat_words"),
        count(F.size(F.filter(words, lambda w: w.endswith("!!"))), "n_shouts"))
    of_lines = lambda found: F.struct(
        count(F.size(found), "n_lines"),
        count(F.size(found) - F.size(F.array_distinct(found)), "n_dup_lines"))
    return docs.withColumn(into, F.struct(
        given(words, of_words).alias("words"),
        given(lines, of_lines).alias("lines"),
        count(F.length(F.regexp_replace(whole, SYMBOLS, "")), "n_symbols"))
    ).withColumn(into, F.struct(f"{into}.words.*", f"{into}.lines.*", f"{into}.n_symbols"))


@dataclass(frozen=True)
class Rule:
    """A failure condition over the measurements; its bit never changes."""
    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "few_words", lambda m: m["n_words"] < 50),
    Rule(1, "repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule(2, "symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule(3, "repeated_lines", lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"])),
    Rule(4, "short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule(5, "long_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
    Rule(6, "shouting", lambda m: 4 * m["n_shouts"] > m["n_words"]),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, by name; any change makes a new version."""
    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        return sum(1 << r.bit for r in rules if r.name in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(r.name for r in RULES))


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``measured`` (see :func:`measure`) and ``failed_bits``, one bit per failed rule."""
    bits = [F.when(r.fails(F.col("measured")), F.lit(1 << r.bit)).otherwise(0).cast("long") for r in rules]
    return measure(docs, text).withColumn("failed_bits", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablations(ledger: DataFrame, policies: Iterable[Policy],
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What every rule of every policy costs: ``policy``, ``version``, ``rule``,
    ``n_kept`` (documents that pass the policy), ``n_failed`` (that fail this rule) and
    ``n_saved`` (that would pass without it).  An empty ledger gives no rows."""
    cases = F.array(*[
        F.struct(F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"),
                 F.lit(r.name).alias("rule"), F.lit(p.mask(rules)).cast("long").alias("mask"),
                 F.lit(1 << r.bit).cast("long").alias("bit"))
        for p in policies for r in rules if r.name in p.rules])
    failed = F.col("failed_bits").bitwiseAND(F.col("mask"))
    total = lambda when, name: F.sum(F.when(when, F.col("n")).otherwise(0)).alias(name)
    return (ledger.groupBy("failed_bits").agg(F.count(F.lit(1)).alias("n"))
            .select("failed_bits", "n", F.inline(cases))
            .groupBy("policy", "version", "rule")
            .agg(total(failed == 0, "n_kept"),
                 total(failed.bitwiseAND(F.col("bit")) != 0, "n_failed"),
                 total(failed == F.col("bit"), "n_saved")))
