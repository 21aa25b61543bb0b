"""Document quality by a learned decision list over text statistics.

Every document gets counts (words, symbols, repeated lines and passages,
capitals).  Fixed base rules reject very short and very repetitive texts.  For
the rest a decision list is learned from labelled documents by sequential
covering: a rule grows one threshold at a time, towards rejecting only
low-quality documents, is pruned on documents set aside, and its matches are
taken out before the next rule grows.  The result reads like

    symbol_share >= 0.17  ->  reject
    upper_share >= 0.62 and mean_length >= 5.1  ->  reject
    otherwise  ->  keep

and is applied as ordered Spark conditions.  Rules learn from counts that
Spark aggregates; no document reaches the driver.

A null text has no words.  Without usable labels everything that passes the
base rules is kept.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.spans import element
from roadpulse.llm.tables import staged

SPACES = r"[\x20\x09-\x0D]"
WINDOW = 8            # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

FEATURES = ["symbol_share", "upper_share", "repeat_share", "line_share", "mean_length", "n_words"]
BINS = 32             # candidate thresholds per feature
MAX_RULES, MAX_CONDITIONS = 12, 4
MIN_PRECISION = 0.9   # a rule must reach it on the documents set aside
MIN_MATCHES = 3


class Condition(NamedTuple):
    feature: str
    above: bool       # value >= threshold, or below it
    threshold: float


Rule = list[Condition]


def _repeated_words(words: Column) -> Column:
    """Words inside a run of ``WINDOW`` words that occurs twice or more."""
    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = lambda s: F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]))
        starts = F.sort_array(F.transform(element(placed, again), lambda x: x["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda acc, at: F.struct((at + WINDOW).alias("end"),
                                     (acc["total"] + at + WINDOW - F.greatest(acc["end"], at)).alias("total")),
            lambda acc: acc["total"])

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.when(F.size(words) > WINDOW, element(runs(words), count)).otherwise(0)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, counts and learned-rule features of every document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    rows = docs.select(
        F.col(id_col).alias("id"), F.filter(F.split(text, SPACES + "+"), lambda w: w != "").alias("words"),
        left(SPACES + "+").alias("word_chars"), left(r"[^#*$%&|<>]+").alias("n_symbols"),
        left(r"[^\p{Lu}]+").alias("n_upper"),
        element(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(filled).alias("n_lines"))
    rows = rows.select("id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                       element(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"), "n_upper", "n_lines")
    share = lambda part, whole: (F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return rows.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_dup_lines", "n_lines").alias("line_share"),
        share("word_chars", "n_words").alias("mean_length"))


def matches_rule(rule: Rule) -> Column:
    """True where all of a rule's thresholds hold."""
    tests = [F.col(c.feature) >= c.threshold if c.above else F.col(c.feature) < c.threshold for c in rule]
    return reduce(Column.__and__, tests, F.lit(True))


def _counts(rows: DataFrame, edges: dict[str, list[float]]) -> dict[str, dict[int, tuple[int, int]]]:
    """(low, good) documents per feature and interval between thresholds."""
    interval = lambda f: F.size(F.filter(F.array(*map(F.lit, edges[f])), lambda e: e <= F.col(f)))
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), interval(f).alias("cell")) for f in FEATURES]))
    found: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in FEATURES}
    for r in (rows.select("low", cells.alias("c")).groupBy("c.feature", "c.cell")
              .agg(F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("good")).collect()):
        found[r["feature"]][r["cell"]] = (r["low"], r["good"])
    return found


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[Condition | None, float]:
    """The threshold that gains most information on low-quality documents, and its precision."""
    best, best_gain, precision = None, 1e-9, 0.0
    for feature, cells in _counts(rows, edges).items():
        low, good = sum(c[0] for c in cells.values()), sum(c[1] for c in cells.values())
        if not low:
            return None, 0.0
        before = math.log2(low / (low + good))
        for k, edge in enumerate(edges[feature], 1):
            over = [sum(c[i] for cell, c in cells.items() if cell >= k) for i in (0, 1)]
            for above, (p, n) in ((True, over), (False, (low - over[0], good - over[1]))):
                gain = p * (math.log2(p / (p + n)) - before) if p >= MIN_MATCHES else 0.0
                if gain > best_gain:
                    best, best_gain, precision = Condition(feature, above, edge), gain, p / (p + n)
    return best, precision


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> list[Rule]:
    """Rules that reject low-quality (label 0) documents, in the order found."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), (1 - F.col(label_col)).cast("int").alias("low"))
    rows = staged(statistics.filter(~F.col("base_failed")).join(known, "id").select(
        "low", *FEATURES, (F.pmod(F.xxhash64("id"), F.lit(3)) > 0).alias("growing")), "quality-training")
    steps = [i / BINS for i in range(1, BINS)]
    cuts = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10000).alias(f) for f in FEATURES],
                    *[F.percentile_approx(F.when(F.col("low") == 1, F.col(f).cast("double")), steps, 10000).alias(f"low {f}")
                      for f in FEATURES]).first()
    edges = {f: sorted({*(cuts[f] or []), *(cuts[f"low {f}"] or [])}) for f in FEATURES}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule: Rule = []
        while len(rule) < MAX_CONDITIONS:
            condition, precision = _best_condition(rows.filter("growing").filter(matches_rule(rule)), edges)
            if condition is None:
                break
            rule.append(condition)
            if precision == 1.0:
                break
        rule = _pruned(rows.filter("not growing"), rule)
        if not rule:
            break
        rules.append(rule)
        rows = rows.filter(~matches_rule(rule))
    return rules


def _pruned(rows: DataFrame, rule: Rule) -> Rule:
    """The rule's best beginning on documents it did not grow on, or nothing."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    if not starts:
        return []
    counts = rows.agg(*[F.struct(F.coalesce(F.sum(F.when(matches_rule(s), F.col("low"))), F.lit(0)),
                                 F.coalesce(F.sum(matches_rule(s).cast("int")), F.lit(0))) for s in starts]).first()
    worth = [((2 * low - n) / n if n else -1.0, -k, low, n) for k, (low, n) in enumerate(counts)]
    _, k, low, n = max(worth)
    return starts[-k] if low >= MIN_MATCHES and low >= MIN_PRECISION * n else []


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every document, whether it fails a base rule, and whether it is ``kept``."""
    statistics = staged(text_statistics(docs, id_col, text_col), "quality-statistics")
    verdict = F.when(F.col("base_failed"), False)
    for rule in learn_rules(statistics, labels, id_col):
        verdict = verdict.when(matches_rule(rule), False)
    return statistics.withColumn("kept", verdict.otherwise(True))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdicts, per document."""
    return judge_quality(docs, labels).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
