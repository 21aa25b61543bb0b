"""The first of many ordered patterns that matches a value.

Testing a value against every pattern takes time that grows with the rule
table.  Here each pattern is filed under a key, a piece of text that every
matching value is sure to contain, and a value is only tested against the
patterns filed under its own keys.  Of these, a pattern is only tried when the
value also holds the pattern's ``part``.  The index is one constant of the plan,
so a lookup needs no join.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_SCHEMA = ("buckets array<array<struct<"
                "position:int,rule_order:int,key:string,part:string,pattern:string,result:string>>>")


class IndexedRule(NamedTuple):
    key: str
    part: str
    rule_order: int
    pattern: str
    result: str | None


def first_match(rules: list[IndexedRule], value: Column, keys: Column,
                matches: Callable[[Column], Column]) -> Column:
    """``rule_order`` and ``result`` of the first rule in ``rules`` that
    ``matches`` accepts for ``value``, or NULL; ``keys`` are all keys of the value."""
    size = 1 << len(rules).bit_length()
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for position, rule in enumerate(rules):
        buckets[crc32(rule.key.encode()) % size].append({"position": position, **rule._asdict()})
    index = F.from_json(F.lit(json.dumps({"buckets": buckets})), INDEX_SCHEMA)["buckets"]
    filed = F.flatten(F.transform(keys, lambda key: F.filter(
        F.get(index, (F.crc32(key) % size).cast("int")),
        lambda rule: (rule["key"] == key) & F.contains(value, rule["part"]))))
    return F.array_min(F.filter(filed, lambda rule: matches(rule["pattern"])))
