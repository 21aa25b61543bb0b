"""Locating pattern matches in text with built-in functions.

``split`` and ``regexp_extract_all`` walk a text's matches in the same order
(leftmost, not overlapping), one returning the text between matches and the
other the matches.  Adding up their lengths gives every match's offsets in
code points without a Python function.

Patterns use possessive repetition, which Java's matcher runs in a loop and
without backtracking, so a text of a million digits neither overflows the
stack nor takes quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offsets are code points from the start of the text; the end is exclusive.
SPAN = "array<struct<kind:string,start:int,end:int>>"
MATCH = "array<struct<start:int,end:int,value:string,left:string,right:string>>"


def element(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Every match with its offsets and up to ``context`` characters around it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    paired = F.zip_with(
        found, F.slice(between, 1, F.size(found)),
        lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {MATCH})").alias("out"))

    def step(acc: Column, item: Column) -> Column:
        begin = acc["at"] + F.length(item["gap"])
        end = begin + F.length(item["value"])
        row = F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value"),
                       F.right(item["gap"], F.lit(context)).alias("left"), F.lit("").alias("right"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(row)).alias("out"))

    located = F.aggregate(paired, start, step, lambda acc: acc["out"])
    if context:
        after = F.transform(F.slice(between, 2, F.size(found)), lambda gap: F.left(gap, F.lit(context)))
        located = F.zip_with(located, after, lambda m, right: m.withField("right", right))
    return F.when(text.rlike(pattern), located).otherwise(F.expr(f"cast(array() as {MATCH})"))


def as_spans(found: Column, kind: str) -> Column:
    """Matches reduced to (kind, start, end)."""
    return F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def ordered(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans sorted by start then kind, or by kind then start; kinds rank as listed."""
    rank = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(
        (s["start"] if by_start else rank[s["kind"]]).alias("first"),
        (rank[s["kind"]] if by_start else s["start"]).alias("second"),
        s["end"].alias("end"), s["kind"].alias("kind"), s["start"].alias("start")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets.

    Spans may overlap; an overlapped one keeps the part after its predecessor.
    """
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        piece = F.when(s["end"] > acc["at"], F.concat(before, F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["out"], F.array(piece)).alias("out"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, step, finish)).otherwise(text)
