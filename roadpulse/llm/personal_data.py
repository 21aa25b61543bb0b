"""Personal data: validated patterns plus identifiers learned from context.

Four kinds are found by pattern and checked: e-mail addresses, IP addresses
(parts up to 255), payment cards (13 to 19 digits with a valid check digit)
and phone numbers (9 to 15 digits).  These *seeds* then teach the words that
stand around identifiers.  Tokens that look like an identifier but fail the
checks (a card number with a typo, an address without a domain ending) are
*candidates*.  Words and values form a graph; a few rounds pass confidence
from seeds to the words beside them and from those words to the values they
introduce.  Only values that end above a high confidence are added, so in a
corpus where plain numbers stand in the same places as card numbers, numbers
stay untouched.

A null text has no spans.  Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.spans import MATCH, SPAN, as_spans, element, joined, masked, matches, ordered
from roadpulse.llm.tables import staged

KINDS = ["email", "ip", "card", "phone"]

#: A new match starts where the last one ended or outside a run of local-part
#: characters: a start inside a run would only match if the run's start did.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with an at sign, which may be an address without a domain ending.
AT_WORD = r"(?<![^\s])[^\s@]*+@[^\s]*+"

CONTEXT = 40      # characters kept on each side of a match
ROUNDS = 3        # passes of confidence over the graph
PRIOR = 2.0       # unseen counterexamples assumed for every pattern
CONFIDENCE = 0.9  # a value is added from here on


NODE = "array<struct<kind:string,start:int,end:int,value:bigint,before:string,after:string,seed:boolean>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_part(part: Column) -> Column:
    significant = F.regexp_replace(part, "^0+", "")
    return (F.length(significant) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), _small_part)
    if kind == "card":
        return digits.between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return digits.between(9, 15)
    return F.lit(True)


def _test(kind: str, valid: bool = True) -> Callable[[Column], Column]:
    return lambda m: _valid(kind, m["value"]) == valid


def _checked(kind: str, valid: bool) -> Column:
    return F.filter(kind, _test(kind, valid))


def _found(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern, valid or not; the cheap test skips most texts."""
    pattern, hint = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+")}[kind]
    found = matches(text, pattern, CONTEXT)
    return found if hint is None else F.when(F.contains(text, F.lit(hint)), found).otherwise(F.expr(f"cast(array() as {MATCH})"))


def _nodes(found: Column, kind: Column | str, seed: bool) -> Column:
    """Matches as graph nodes: what they are, where, and the words beside them."""
    def node(m: Column) -> Column:
        named = F.lit(kind) if isinstance(kind, str) else kind(m)
        return F.struct(
            named.alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            F.xxhash64(F.lower(m["value"])).alias("value"),
            F.lower(F.regexp_extract(m["left"], r"([^\s]++)\s*+$", 1)).alias("before"),
            F.lower(F.regexp_extract(m["right"], r"^[^\s]*+\s*+([^\s]++)", 1)).alias("after"),
            F.lit(seed).alias("seed"))
    return F.transform(found, node)


def located(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, a ``key`` of id and text, its checked ``spans`` and its graph ``nodes``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", F.xxhash64("id", "text").alias("key"), *[_found(text, k).alias(k) for k in KINDS],
                       F.when(F.contains(text, F.lit("@")), matches(text, AT_WORD, CONTEXT))
                       .otherwise(F.expr(f"cast(array() as {MATCH})")).alias("at_word"))
    valid = {k: _checked(k, True) for k in KINDS}
    broken = {k: _checked(k, False) for k in ("ip", "card")}
    number = F.filter(broken["card"], lambda m: F.length(_digits(m["value"])).between(9, 19))
    number_kind = lambda m: F.when(F.length(_digits(m["value"])) >= 13, "card").otherwise("phone")
    bare_at = F.filter(F.col("at_word"), lambda m: ~m["value"].rlike(EMAIL))
    return rows.select(
        "id", "key", F.concat(*[as_spans(valid[k], k) for k in KINDS]).cast(SPAN).alias("spans"),
        F.concat(*[_nodes(valid[k], k, True) for k in KINDS], _nodes(broken["ip"], "ip", False),
                 _nodes(number, number_kind, False), _nodes(bare_at, "email", False)).cast(NODE).alias("nodes"))


def learned_values(nodes: DataFrame) -> DataFrame:
    """(kind, value) of candidates that the words around them mark as identifiers.

    A cue is the word before or after a value.  A cue's score is the share of
    its distinct values held to be identifiers, damped by ``PRIOR`` unseen
    counterexamples; a candidate takes the score of its best cue.
    """
    cues = F.array(F.concat(F.lit("<"), F.col("before")), F.concat(F.lit(">"), F.col("after")))
    edges = (nodes.select("kind", "value", "seed", F.explode(cues).alias("cue"))
             .filter(F.length("cue") > 1)
             .groupBy("kind", "cue", "value").agg(F.max("seed").alias("seed")))
    edges = staged(edges, "identifier-graph")
    beliefs = None
    for _ in range(ROUNDS):
        known = edges.withColumn("belief", F.col("seed").cast("double"))
        if beliefs is not None:
            known = (edges.join(beliefs, ["kind", "value"], "left")
                     .withColumn("belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("learned", F.lit(0.0)))))
        scores = known.groupBy("kind", "cue").agg(
            (F.sum("belief") / (F.count("*") + F.lit(PRIOR))).alias("score"))
        beliefs = (edges.filter(~F.col("seed")).join(scores, ["kind", "cue"])
                   .groupBy("kind", "value").agg(F.max("score").alias("learned")))
    return beliefs.filter(F.col("learned") >= CONFIDENCE).select("kind", "value")


def _learned_spans(found: DataFrame) -> DataFrame:
    """``key`` and ``learned`` spans of documents that have some."""
    nodes = found.select("key", F.explode("nodes").alias("n")).select("key", "n.*")
    return staged(nodes.filter(~F.col("seed")).join(learned_values(nodes), ["kind", "value"]).groupBy("key")
                  .agg(F.collect_set(F.struct("kind", "start", "end")).cast(SPAN).alias("learned")), "learned-identifiers")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, checked ``spans`` and ``learned`` spans of every document.

    Repeated ids are kept as separate rows, each with the spans of its own text.
    """
    found = staged(located(docs, id_col, text_col), "personal-data")
    return found.select("id", "key", "spans").join(_learned_spans(found), "key", "left").select(
        "id", "spans", F.coalesce("learned", F.expr(f"cast(array() as {SPAN})")).alias("learned"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every identifier in the text replaced by its kind, like ``<EMAIL>``.

    The checked patterns are matched again where the text is, so that only
    the few learned spans have to find their documents.
    """
    learned = _learned_spans(staged(located(docs, id_col, text_col).filter(F.size("nodes") > 0), "personal-data"))
    left, right = docs.alias("docs"), learned.alias("found")
    text = F.col(f"docs.{text_col}")
    checked = [as_spans(F.filter(_found(text, k), _test(k)), k) for k in KINDS]
    spans = F.concat(*checked, F.coalesce("found.learned", F.expr(f"cast(array() as {SPAN})"))).cast(SPAN)
    clean = F.when(text.isNotNull(), element(spans, lambda s: masked(text, s)))
    return left.join(right, F.xxhash64(f"docs.{id_col}", text) == F.col("found.key"), "left").select(
        *[clean.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the checked spans and all spans, per document."""
    found = find_personal_data(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    everything = ordered(F.concat("spans", "learned"), KINDS, by_start=False)
    return found.select(
        F.col("id").alias("doc_id"), *[count(k) for k in KINDS],
        F.sha2(joined(ordered(F.col("spans"), KINDS, by_start=False)), 256).alias("base_sha256"),
        joined(everything).alias("spans"))
