"""Ordered phrase classifier.

Each rule is a phrase and a label; the label of the lowest-ordered phrase that
occurs in the text as whole words wins, else ``Not Relevant``.  "Whole words"
means no letter, digit or underscore touches either end of the phrase, and a
space inside a phrase matches any one whitespace character (a newline too), so
line breaks and surrounding text do not matter while letter case does.

Phrases are filed under their first word (``functions.rule_index``), so a text
is only searched for phrases that start with one of its own words.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.rule_index import IndexedRule, first_match
from roadpulse.sources.tables import bounded_rows, read_table

NOT_RELEVANT = "Not Relevant"
ACCIDENT = "Accident"
# Labels that are not non-accident incidents.
NON_INCIDENT_LABELS = (ACCIDENT, NOT_RELEVANT)

_WORD = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class PhraseRule:
    order: int
    phrase: str
    label: str


def phrase_regex(phrase: str) -> str:
    """Java regex matching ``phrase`` as whole words anywhere in a text."""
    parts = [re.escape(p) for p in phrase.split(" ")]
    body = r"\s".join(parts)
    return rf"(?U)(?<!{_WORD}){body}(?!{_WORD})"


def first_word(phrase: str) -> str:
    """The first run of letters, digits and underscores; ``''`` if there is none."""
    spaced = "".join(c if c == "_" or unicodedata.category(c)[0] in "LN" else " " for c in phrase)
    return next(iter(spaced.split()), "")


def rules_from_rows(rows) -> list[PhraseRule]:
    rules = [PhraseRule(int(r["rule_order"]), r["phrase"], r["label"]) for r in rows
             if r["phrase"] is not None and r["label"] is not None]
    return sorted(rules, key=lambda r: r.order)


def load_rules(spark: SparkSession, base: str) -> list[PhraseRule]:
    df = read_table(spark, base, "incident_rules")
    return rules_from_rows(bounded_rows(df, what="incident_rules"))


def label_expr(rules: list[PhraseRule], text="text") -> Column:
    """The label of ``text`` under ``rules`` (first match in rule order)."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(t, F.lit(f"{_WORD}+"), F.lit(0))
    keys = F.array_distinct(F.concat(words, F.array(F.lit(""))))
    indexed = [IndexedRule(first_word(r.phrase), r.phrase.split(" ")[-1], r.order, phrase_regex(r.phrase), r.label)
               for r in rules]
    return F.coalesce(first_match(indexed, t, keys, lambda regex: F.rlike(t, regex))["result"], F.lit(NOT_RELEVANT))


def labels(rules: list[PhraseRule]) -> list[str]:
    """Distinct labels in first-rule order."""
    seen: list[str] = []
    for r in rules:
        if r.label not in seen:
            seen.append(r.label)
    if NOT_RELEVANT not in seen:
        seen.append(NOT_RELEVANT)
    return seen


def incident_labels(rules: list[PhraseRule]) -> list[str]:
    """Labels that count as non-accident incidents."""
    return [x for x in labels(rules) if x not in NON_INCIDENT_LABELS]
