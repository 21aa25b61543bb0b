"""Large rule and alias tables give what trying every rule in order would give."""

from __future__ import annotations

import random
import re

from roadpulse.functions.aliases import AliasRule, canonical_expr, matched_order_expr
from roadpulse.functions.classify import NOT_RELEVANT, PhraseRule, first_word, label_expr

N_RULES = 20_000


def test_twenty_thousand_phrases(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["#tag", "on-ramp", "Été", "a_b"]
    rules = [PhraseRule(i + 1, " ".join(rng.choices(words, k=rng.choice([2, 2, 3]))), f"label {i}") for i in range(N_RULES)]
    rules[17] = PhraseRule(18, "!!", "loud")
    rules[40] = PhraseRule(41, "-- w1", "dashed")
    texts = [rng.choice([" ", "\n", "x", ", "]).join(rng.choices(words, k=rng.randint(1, 4)))
             + rng.choice(["", " ", "_"]) + " ".join(rng.choices(words, k=12)) for _ in range(60)]
    texts += ["", "so!!", "so !! ", "so -- w1", "-- w11", "ww1 w2", None]

    def expected(text):
        for rule in rules if text else []:
            body = r"\s".join(map(re.escape, rule.phrase.split(" ")))
            if rule.phrase.split(" ")[0] in text and re.search(rf"(?<!\w){body}(?!\w)", text):
                return rule.label
        return NOT_RELEVANT
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = dict(rows.select("i", label_expr(rules)).collect())
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert len(set(got.values())) > 20
    assert {r[0] for r in rows.select(label_expr([])).collect()} == {NOT_RELEVANT}


def test_first_word():
    assert [first_word(p) for p in ("Off-ramp closed", "#Été 1", "--", "", "a_b c")] == ["Off", "Été", "", "", "a_b"]


def test_twenty_thousand_aliases(spark):
    rng = random.Random(4)

    def name(k):
        return "".join(rng.choices("abÉ", k=k))
    patterns = ["%", "_", "a\\%", "a%b", "%É"] + [name(rng.randint(4, 9)) + rng.choice(["", "%", "_", "_a%"]) for _ in range(N_RULES)]
    cities = ["AAA", "BBB"]
    rules = [AliasRule(city, i + 1, p, f"{city} {i}") for city in cities
             for i, p in enumerate(patterns[5:N_RULES // 2] + patterns[:5])]
    places = [name(rng.randint(1, 12)) for _ in range(50)] + ["", "a%", "zz", "z\nb", None]
    rows = [(c, p) for c in [*cities, "CCC"] for p in places]

    def regex(pattern):
        parts = re.findall(r"\\.|.", pattern)
        return re.compile("".join({"%": ".*", "_": "."}.get(x, re.escape(x[-1])) for x in parts), re.DOTALL)
    compiled = [(r, regex(r.pattern)) for r in rules]

    def expected(city, place):
        hit = next((r for r, rx in compiled if r.city == city and place is not None and rx.fullmatch(place)), None)
        return (hit.canonical, hit.order) if hit else (place, None)
    df = spark.createDataFrame(rows, "city string, location string")
    got = df.select("city", "location", canonical_expr(rules), matched_order_expr(rules)).collect()
    assert [tuple(r) for r in got] == [(c, p, *expected(c, p)) for c, p in rows]
    assert len({r[3] for r in got}) > 20
