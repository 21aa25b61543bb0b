"""Toxic text, found by two Kneser-Ney character models.

One model learns how words are spelled in documents labelled toxic, the other
in ordinary ones.  Each predicts a character from the four before it with
absolute discounting.  What a model has not seen it takes from one lower-order
model that both share; n-grams that neither has seen count for neither side.

A word's evidence is the difference of the two log-likelihoods.  A document is
described by this difference per character over the whole text and by its
strongest words per character and in total, since one insult in a long text is enough.  A
logistic curve over these turns them into a score; it is fitted on labelled
documents that the models did not count.

N-gram counts cover every labelled training document; Spark aggregates them and
all terms of the models.  Every task holds the ``MAX_GRAMS`` most frequent
n-grams.  If there are more, words with an n-gram that is not held are looked
up by a join, so scores do not depend on how many are held.  A text without
words scores like one in which no n-gram is known, as an ordinary one; without labels of both
classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.letter_grams import BITS, find_sorted, letter_grams
from roadpulse.llm.tables import HELD_OUT_BUCKET, staged, training_bucket
from roadpulse.llm.word_codes import PUNCTUATION, text_blocks, text_pieces
from roadpulse.llm.worker_memory import let_go

ORDER = 5
DISCOUNT = 0.75
MAX_GRAMS = 1_000_000     # n-grams that every task holds
STRONGEST = 3             # words that describe a document besides its mean
FIT_BUCKET = 4            # training bucket the curve is fitted on
MAX_FIT_ROWS = 20_000     # labelled documents for the curve


class HeldGrams(NamedTuple):
    grams: np.ndarray      # sorted
    evidence: np.ndarray   # log-likelihood difference of each
    complete: bool         # whether all n-grams are held


class ToxicityModel(NamedTuple):
    held: Broadcast        # HeldGrams
    evidence: DataFrame    # of every n-gram
    curve: np.ndarray      # intercept and weights
    scale: np.ndarray      # mean and deviation of the descriptions


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of blocks of (text, toxic)."""
    let_go()
    for batch in batches:
        for row, texts in text_blocks(batch.column(0)):
            codes, text, order, bounds = text_pieces(texts, separator=PUNCTUATION)
            grams, owner = letter_grams([text(i) for i in range(len(codes))], ORDER, ORDER - 1)
            toxic = np.repeat(np.asarray(batch.column(1).slice(row, len(texts))), np.diff(bounds))
            times = [np.bincount(order[toxic == kind], minlength=len(codes))[owner] for kind in (1, 0)]
            distinct, place = np.unique(grams, return_inverse=True)
            yield pa.record_batch([pa.array(distinct), *(pa.array(np.bincount(place, t, len(distinct)).astype(np.int64))
                                                         for t in times)], ["gram", "toxic", "ordinary"])


def _ending(gram: str, size: int) -> Column:
    """The last ``size`` characters of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << (BITS * size)) - 1))


def _context(gram: str) -> Column:
    """An n-gram without its last character."""
    return F.shiftright(gram, BITS)


def _shared_model(counted: DataFrame) -> DataFrame:
    """``ending`` and ``chance``: the lower-order model's probability of the last character of each.

    Lower orders count in how many places a shorter n-gram was seen, not how
    often, and blend with the next shorter one.
    """
    sizes = F.explode(F.array(*[F.struct(F.lit(n).alias("size"), _ending("gram", n).alias("ending")) for n in range(1, ORDER)]))
    seen = counted.select(sizes.alias("e")).groupBy("e.size", "e.ending").agg(F.count("*").alias("seen"))
    seen = seen.withColumn("context", _context("ending"))
    after = seen.groupBy("size", "context").agg(F.sum("seen").alias("total"), F.count("*").alias("kinds"))
    terms = staged(seen.join(after, ["size", "context"]).select(
        "size", "ending", "kinds", (F.greatest(F.col("seen") - DISCOUNT, F.lit(0.0)) / F.col("total")).alias("own"),
        (DISCOUNT * F.col("kinds") / F.col("total")).alias("rest")), "lower-orders")
    chance = terms.filter("size = 1").select("ending", (F.col("own") + F.col("rest") / F.col("kinds")).alias("chance"))
    for size in range(2, ORDER):
        shorter = chance.select(F.col("ending").alias("shorter"), F.col("chance").alias("blend"))
        chance = (terms.filter(F.col("size") == size).withColumn("shorter", _ending("ending", size - 1)).join(shorter, "shorter")
                  .select("ending", (F.col("own") + F.col("rest") * F.col("blend")).alias("chance")))
    return chance


def _evidence(counted: DataFrame) -> DataFrame:
    """Log-likelihood differences of n-grams."""
    kinds = ("toxic", "ordinary")
    left = lambda kind: F.when(F.sum(kind) > 0, DISCOUNT * F.count_if(F.col(kind) > 0) / F.sum(kind)).otherwise(1.0)
    contexts = staged(counted.groupBy(_context("gram").alias("context")).agg(
        *[F.greatest(F.sum(k), F.lit(1)).alias(f"{k}_total") for k in kinds], *[left(k).alias(f"{k}_left") for k in kinds]), "contexts")
    log = lambda kind: F.log(F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.col(f"{kind}_total") + F.col(f"{kind}_left") * F.col("chance"))
    grams = (counted.withColumn("context", _context("gram")).withColumn("ending", _ending("gram", ORDER - 1))
             .join(contexts, "context").join(_shared_model(counted), "ending")
             .select("gram", (F.col("toxic") + F.col("ordinary")).alias("times"), (log("toxic") - log("ordinary")).cast("float").alias("evidence")))
    return staged(grams, "evidence")


def _hold(evidence: DataFrame, size: int) -> HeldGrams:
    """The most frequent n-grams."""
    complete = size <= MAX_GRAMS
    chosen = evidence if complete else evidence.orderBy(F.desc("times"), "gram").limit(MAX_GRAMS)
    grams = chosen.select("gram", "evidence").toArrow().sort_by("gram")
    return HeldGrams(grams["gram"].to_numpy(), grams["evidence"].to_numpy(), complete)


class _Words(NamedTuple):
    """Distinct words of some texts, valued by the n-grams held."""
    codes: np.ndarray
    value: np.ndarray
    size: np.ndarray     # n-grams
    order: np.ndarray    # numbers of the words in text order
    bounds: np.ndarray   # text i has order[bounds[i]:bounds[i + 1]]
    missing: np.ndarray  # n-grams to look up
    owner: np.ndarray    # number of the word of each


def _words(held: HeldGrams, texts: pa.Array) -> _Words:
    codes, text, order, bounds = text_pieces(texts, separator=PUNCTUATION)
    grams, owner = letter_grams([text(i) for i in range(len(codes))], ORDER, ORDER - 1)
    at, known = find_sorted(held.grams, grams)
    value = np.zeros(len(grams))
    value[known] = held.evidence[at[known]]
    if held.complete:
        known[:] = True
    return _Words(codes, np.bincount(owner, value, len(codes)), np.bincount(owner, minlength=len(codes)), order, bounds,
                  grams[~known], owner[~known])


def _descriptions(held: HeldGrams, texts: pa.Array) -> np.ndarray:
    """Mean difference per character and the strongest words' differences, per text."""
    words = _words(held, texts)
    word, size = words.value[words.order], words.size[words.order]
    rows = np.zeros((len(texts), 1 + 2 * STRONGEST))
    for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if begin < end:
            own = word[begin:end]
            rate = own / size[begin:end]
            k = min(STRONGEST, end - begin)
            rows[i, 0] = own.sum() / size[begin:end].sum()
            rows[i, 1:1 + k] = -np.sort(np.partition(-own, k - 1)[:k])
            rows[i, 1 + STRONGEST:1 + STRONGEST + k] = -np.sort(np.partition(-rate, k - 1)[:k])
    return rows


def _fit_curve(rows: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on standardised descriptions, by Newton steps with a mild penalty."""
    scale = np.stack([rows.mean(axis=0), rows.std(axis=0) + 1e-9])
    x = np.hstack([np.ones((len(rows), 1)), (rows - scale[0]) / scale[1]])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [1.0] * rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights, scale


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel | None:
    """Both models and the curve from labelled documents outside the held-out bucket."""
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    bucket = training_bucket("id")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counting = known.filter(~bucket.isin(HELD_OUT_BUCKET, FIT_BUCKET))
    counted = staged(rows.join(counting.hint("merge"), "id").select("text", "toxic")
                     .mapInArrow(_gram_counts, "gram bigint, toxic bigint, ordinary bigint")
                     .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "gram-counts")
    size, *totals = counted.agg(F.count("*"), F.sum("toxic"), F.sum("ordinary")).first()
    if not all(totals):
        return None
    evidence = _evidence(counted)
    held = docs.sparkSession.sparkContext.broadcast(_hold(evidence, size))
    model = ToxicityModel(held, evidence, np.zeros(0), np.zeros(0))
    fitting = known.filter(bucket == FIT_BUCKET)
    share = min(1.0, MAX_FIT_ROWS / max(1, fitting.count()))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = _described(rows.join(F.broadcast(fitting.filter(chosen)), "id").select("toxic", "text"), model,
                        lambda found: pa.array(list(found), pa.list_(pa.float64())), "description array<double>").toPandas()
    if sample["toxic"].nunique() < 2:
        return None
    # Texts of unknown n-grams are described by zeros; some of them, as ordinary ones, teach the curve that they tell nothing.
    unknown = np.zeros((1 + len(sample) // 20, 1 + 2 * STRONGEST))
    curve, scale = _fit_curve(np.vstack([*sample["description"], unknown]), np.append(sample["toxic"], unknown[:, 0]))
    return model._replace(curve=curve, scale=scale)


def _text_parts(held: HeldGrams, texts: pa.Array) -> list[pa.Array]:
    """Per text: sums and strongest values of the words valued by ``held``, and the other words."""
    words = _words(held, texts)
    is_open = np.zeros(len(words.codes), bool)
    is_open[words.owner] = True
    total, size = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    best, rates = [], []
    for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        own = words.order[begin:end]
        size[i] = words.size[own].sum()
        own = own[~is_open[own]]
        total[i] = words.value[own].sum()
        best.append(-np.sort(-words.value[own])[:STRONGEST])
        rates.append(-np.sort(-words.value[own] / words.size[own])[:STRONGEST])
    at = np.flatnonzero(is_open[words.order])
    row = np.searchsorted(words.bounds, at, "right") - 1
    pairs, times = np.unique(row * max(1, len(words.codes)) + words.order[at], return_counts=True)
    row, word = np.divmod(pairs, max(1, len(words.codes)))
    order = np.argsort(words.owner, kind="stable")
    edges = np.searchsorted(words.owner[order], np.arange(len(words.codes) + 1)).astype(np.int32)
    grams = pa.ListArray.from_arrays(pa.array(edges), pa.array(words.missing[order])).take(pa.array(word))
    entries = pa.StructArray.from_arrays(
        [pa.array(words.codes[word].view(np.int64)), pa.array(times.astype(np.int64)), pa.array(words.size[word].astype(np.int64)),
         pa.array(words.value[word]), grams], ["code", "times", "size", "value", "grams"])
    bounds = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    numbers = pa.list_(pa.float64())
    return [pa.array(total), pa.array(size), pa.array(best, numbers), pa.array(rates, numbers),
            pa.ListArray.from_arrays(pa.array(bounds), entries)]


def _looked_up(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The first column and the description of the text in the second, with n-grams joined to the whole model.

    Only distinct words with an n-gram that tasks do not hold are joined, so no
    frequent n-gram gathers in one task.
    """
    held, first = model.held, rows.schema[0]
    names = ["total", "size", "best", "rates", "open"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), *_text_parts(held.value, texts)], [first.name, *names])

    parts = staged(rows.mapInArrow(split, (
        f"{first.name} {first.dataType.simpleString()}, total double, size bigint, best array<double>, rates array<double>, "
        "open array<struct<code: bigint, times: bigint, size: bigint, value: double, grams: array<bigint>>>"))
        .withColumn("row", F.monotonically_increasing_id()), "text-parts")
    words = parts.select("row", F.explode("open").alias("w")).select("row", "w.*")
    wanted = words.select("code", "grams").dropDuplicates(["code"]).select("code", F.explode("grams").alias("gram"))
    grams = (wanted.select("gram").distinct().join(model.evidence.select("gram", "evidence"), "gram", "left")
             .select("gram", F.coalesce("evidence", F.lit(0.0)).cast("double").alias("found")))
    found = wanted.join(grams, "gram").groupBy("code").agg(F.sum("found").alias("found"))
    own = F.col("value") + F.col("found")
    often = F.least("times", F.lit(STRONGEST)).cast("int")
    added = words.join(found, "code").groupBy("row").agg(
        F.sum(own * F.col("times")).alias("more"), F.flatten(F.collect_list(F.array_repeat(own, often))).alias("more_best"),
        F.flatten(F.collect_list(F.array_repeat(own / F.col("size"), often))).alias("more_rates"))
    none = F.expr("cast(array() as array<double>)")
    strongest = lambda name: F.slice(F.concat(F.sort_array(F.concat(name, F.coalesce(f"more_{name}", none)), asc=False),
                                              F.array_repeat(F.lit(0.0), STRONGEST)), 1, STRONGEST)
    mean = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.greatest("size", F.lit(1))
    return parts.drop("open").join(added, "row", "left").select(
        first.name, F.concat(F.array(mean), strongest("best"), strongest("rates")).alias("description"))


def _described(rows: DataFrame, model: ToxicityModel, finish: Callable[[np.ndarray], pa.Array], column: str) -> DataFrame:
    """The first column, and ``column`` with what ``finish`` makes of the descriptions of the texts in the second."""
    held, first = model.held, rows.schema[0]
    complete = held.value.complete
    names = [first.name, column.split()[0]]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if complete:
                for row, texts in text_blocks(batch.column(1)):
                    yield pa.record_batch([batch.column(0).slice(row, len(texts)), finish(_descriptions(held.value, texts))], names)
            else:
                found = batch.column(1).flatten().to_numpy().reshape(-1, 1 + 2 * STRONGEST)
                yield pa.record_batch([batch.column(0), finish(found)], names)

    return (rows if complete else _looked_up(rows, model)).mapInArrow(describe, f"{first.name} {first.dataType.simpleString()}, {column}")


def _score(curve: np.ndarray, scale: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = curve[0] + (rows - scale[0]) / scale[1] @ curve[1:]
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The first column and the ``score`` of the text in the second."""
    curve, scale = model.curve, model.scale
    return _described(rows, model, lambda found: pa.array(_score(curve, scale, found)), "score double")


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = learn_toxicity(docs, labels, id_col, text_col)
    return rows.select("id", F.lit(0.0).alias("score")) if model is None else _scored(rows, model)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without documents that score 0.5 or more.

    No document moves between tasks if these hold all n-grams.
    """
    model = learn_toxicity(docs, labels, id_col, text_col)
    if model is None:
        return docs
    held, curve, scale = model.held, model.curve, model.scale
    if not held.value.complete:
        key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("key")
        toxic = _scored(docs.select(key, text_col), model).filter("score >= 0.5").select("key.*").distinct()
        return docs.join(toxic, docs[id_col].eqNullSafe(toxic["id"]) & (F.xxhash64(docs[text_col]) == toxic["text_hash"]), "left_anti")
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(place)):
                found = _score(curve, scale, _descriptions(held.value, texts))
                yield batch.slice(row, len(texts)).filter(pa.array(found < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict per document, and whether its label was kept from training."""
    return score_toxicity(docs, labels).select(
        F.col("id").alias("doc_id"), (training_bucket("id") == HELD_OUT_BUCKET).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
