"""Per-city location aliases.

Each city has ordered SQL ``LIKE`` patterns (case-sensitive, whole value) that
rewrite a location spelling to its canonical name; the first matching pattern
wins and other locations pass through.  Patterns are filed under their city and
the text before their first wildcard (``functions.rule_index``), so a location
is only compared with the patterns of its city that start as it does.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.rule_index import IndexedRule, first_match
from roadpulse.sources.tables import bounded_rows, read_table


@dataclass(frozen=True)
class AliasRule:
    city: str
    order: int
    pattern: str
    canonical: str


def load_aliases(spark: SparkSession, base: str) -> list[AliasRule]:
    df = read_table(spark, base, "place_aliases").select(
        "city_code", "rule_order", "pattern", "canonical")
    rows = bounded_rows(df, what="place_aliases")
    rules = [AliasRule(r["city_code"], int(r["rule_order"]), r["pattern"], r["canonical"])
             for r in rows if r["city_code"] is not None and r["pattern"] is not None]
    return sorted(rules, key=lambda a: (a.city, a.order))


def canonical_expr(rules: list[AliasRule], city="city", location="location") -> Column:
    """The canonical location of ``location`` in ``city``."""
    loc = F.col(location) if isinstance(location, str) else location
    c = F.col(city) if isinstance(city, str) else city
    return F.coalesce(_match(rules, c, loc)["result"], loc)


def matched_order_expr(rules: list[AliasRule], city="city", location="location") -> Column:
    """``rule_order`` of the matching alias pattern, NULL when none matches."""
    loc = F.col(location) if isinstance(location, str) else location
    c = F.col(city) if isinstance(city, str) else city
    return _match(rules, c, loc)["rule_order"]


def _match(rules: list[AliasRule], city: Column, location: Column) -> Column:
    literals = [re.split(r"[%_\\]", r.pattern) for r in rules]
    indexed = [IndexedRule(f"{r.city}\n{parts[0]}", parts[-1], r.order, r.pattern, r.canonical)
               for r, parts in zip(rules, literals)]
    longest = F.lit(max((len(parts[0]) for parts in literals), default=0))
    starts = F.transform(F.sequence(F.lit(0), F.when(location.isNotNull(), F.least(F.length(location), longest))),
                         lambda n: F.concat(city, F.lit("\n"), F.substring(location, F.lit(1), n)))
    return first_match(indexed, location, starts, lambda pattern: F.like(location, pattern))
