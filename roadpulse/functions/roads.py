"""Road extraction from post text.

Two extractions exist:

* ``pairing_road`` reproduces the live pairing job's rule, quirks included:
  after turning " between " and then " before " into " at ", it takes the
  characters after the earliest "on" that has an "at" later on the same line,
  up to the last "at" on that line - inside words too, untrimmed - and ``''``
  when there is none (an empty road is contained in every text).
* ``template_road`` reads the usual template
  ``<headline> in #<place> on <road> <connector> ...``: the text after the
  first " on " that follows " in #", up to the first connector word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?d): only '\n' ends a line, so "the same line" means the same '\n'-line.
PAIRING_ROAD_REGEX = r"(?d)on(.*)at"

# Connector words that end a road in the usual post template.
CONNECTORS = ["at", "between", "before", "after", "approaching", "near", "from"]
COMPASS_WORDS = ["north", "south", "east", "west",
                 "northeast", "northwest", "southeast", "southwest"]

TEMPLATE_ROAD_REGEX = (
    r"(?s)^.*? in #.*? on (.*?)(?: (?:" + "|".join(CONNECTORS) + r") | (?:"
    + "|".join(COMPASS_WORDS) + r") of )")


def _text(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pairing_road(text="text") -> Column:
    t = _text(text)
    rewritten = F.replace(F.replace(t, F.lit(" between "), F.lit(" at ")),
                          F.lit(" before "), F.lit(" at "))
    return F.regexp_extract(rewritten, PAIRING_ROAD_REGEX, 1)


def template_road(text="text") -> Column:
    """The road, or NULL when the text does not follow the template."""
    t = _text(text)
    road = F.regexp_extract(t, TEMPLATE_ROAD_REGEX, 1)
    return F.when(t.rlike(TEMPLATE_ROAD_REGEX) & (road != F.lit("")), road)
