"""Secrets in text, and weak candidates that other parts of a login confirm.

Three kinds are reported wherever they stand: an assignment of 12 or more
characters to a name like ``password`` or ``api_key``, a cloud access key
identifier, and a run of 16 or more lower-case hexadecimal digits.

A login often comes in parts that look harmless alone: an access identifier,
a secret and the endpoint they open.  Weak parts (a short assigned value, a
mixed-case token of 20 or more characters, an upper-case account identifier,
a host address) are collected with their offsets and joined by interval: a
weak identifier or secret is reported only when its complement stands within
``SCOPE`` characters in the same document.  An endpoint confirms a weak
secret but is not itself reported.

A null text has no secrets.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.spans import MATCH, SPAN, as_spans, joined, matches, ordered
from roadpulse.llm.tables import staged

KINDS = ["assign", "access", "hex", "identifier", "secret"]
BASE = KINDS[:3]

NAME = "(?i:password|passwd|secret|token|api_?key)[\"']?+\\x20*+[:=]\\x20*+[\"']?+"
ASSIGN = NAME + "[A-Za-z0-9+/_.=-]++"
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

#: Weak parts: an upper-case identifier with letters and digits, a long token that mixes
#: cases and digits, and a host address.
WEAK_IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Z]*+[0-9])(?=[0-9]*+[A-Z])[A-Z0-9]{16,32}+(?![A-Za-z0-9])"
WEAK_TOKEN = (r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])"
              r"[A-Za-z0-9+/_-]{20,}+=*+(?![A-Za-z0-9+/=_-])")
ENDPOINT = r"https?://[^\s\"'<>]++"

SCOPE = 240  # characters between parts of one login


def _value_length(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "^" + NAME, ""))


def located(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, a ``key`` of id and text, its certain ``spans`` and its weak ``parts``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.expr(f"cast(array() as {MATCH})")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.xxhash64("id", "text").alias("key"), matches(text, ASSIGN).alias("assign"), matches(text, HEX).alias("hex"),
        F.when(F.contains(text, F.lit("AKIA")), matches(text, ACCESS)).otherwise(none).alias("access"),
        matches(text, WEAK_IDENTIFIER).alias("identifier"), matches(text, WEAK_TOKEN).alias("token"),
        F.when(F.contains(text, F.lit("://")), matches(text, ENDPOINT)).otherwise(none).alias("endpoint"))
    strong = F.filter("assign", lambda m: _value_length(m["value"]) >= 12)
    short = F.filter("assign", lambda m: _value_length(m["value"]) < 12)
    return rows.select(
        "id", "key", F.concat(as_spans(strong, "assign"), as_spans(F.col("access"), "access"),
                       as_spans(F.col("hex"), "hex")).cast(SPAN).alias("spans"),
        F.concat(as_spans(F.col("access"), "known identifier"), as_spans(strong, "known secret"),
                 as_spans(F.col("identifier"), "identifier"), as_spans(short, "secret"),
                 as_spans(F.col("token"), "secret"), as_spans(F.col("endpoint"), "endpoint")).cast(SPAN).alias("parts"))


def linked_parts(found: DataFrame) -> DataFrame:
    """Weak identifiers and secrets whose complement stands within ``SCOPE``.

    Parts meet by document and by cell of ``SCOPE`` characters.  A part stands
    in every cell it touches, and a weak one also visits a cell on either side,
    so parts of any length meet and a document full of them is compared cell
    by cell.
    """
    parts = found.select("key", F.explode("parts").alias("p")).select("key", "p.*")
    first, last = F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)
    weak = (parts.filter(F.col("kind").isin("identifier", "secret"))
            .withColumn("cell", F.explode(F.sequence(first - 1, last + 1))))
    other = parts.select(F.col("key").alias("other_key"), F.explode(F.sequence(first, last)).alias("other_cell"),
                         F.col("kind").alias("other"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    complement = (((F.col("kind") == "identifier") & F.col("other").isin("secret", "known secret"))
                  | ((F.col("kind") == "secret") & F.col("other").isin("identifier", "known identifier", "endpoint")))
    near = (F.col("other_start") < F.col("end") + SCOPE) & (F.col("start") < F.col("other_end") + SCOPE)
    apart = (F.col("other_start") >= F.col("end")) | (F.col("start") >= F.col("other_end"))
    return (weak.join(other, (F.col("key") == F.col("other_key")) & (F.col("cell") == F.col("other_cell"))
                      & complement & near & apart, "left_semi")
            .select("key", "kind", "start", "end"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, certain ``spans`` and ``linked`` weak spans of every document.

    Repeated ids are kept as separate rows, each with the spans of its own text.
    """
    found = staged(located(docs, id_col, text_col), "secrets")
    linked = linked_parts(found).groupBy("key").agg(
        F.collect_set(F.struct("kind", "start", "end")).cast(SPAN).alias("linked"))
    return (found.select("id", "key", "spans").join(linked, "key", "left")
            .select("id", "spans", F.coalesce("linked", F.expr(f"cast(array() as {SPAN})")).alias("linked")))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the certain spans and all spans, per document."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *[count(k) for k in BASE],
        F.sha2(joined(ordered(F.col("spans"), KINDS, by_start=True)), 256).alias("base_sha256"),
        joined(ordered(F.concat("spans", "linked"), KINDS, by_start=True)).alias("spans"))
