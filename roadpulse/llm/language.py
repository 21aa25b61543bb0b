"""Language identification: known words first, then ever shorter letter groups.

Training counts, per language, the words and the runs of one to five letters
of labelled documents.  A word seen in training scores by its log-frequency in
each language.  An unseen word scores by its runs of five letters; if none was
seen either, by its runs of four, and so on down to single letters.  A text
takes the language with the highest sum over its words; its score is that
language's share of the likelihood per word.

The model is fitted on a sample of about ``MAX_TRAINING_ROWS`` whole documents,
in which rare languages keep all of theirs, so its size does not follow the data's.
It keeps every word and run of the sample.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.letter_grams import find_sorted, letter_grams
from roadpulse.llm.tables import HELD_OUT_BUCKET, staged, training_bucket
from roadpulse.llm.word_codes import PUNCTUATION, text_blocks, text_pieces

UNKNOWN = "und"
LONGEST = 5                  # letters of a run
MAX_TRAINING_ROWS = 20_000
SMOOTHING = 0.5              # occurrences assumed for what a language lacks
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: dict[int, np.ndarray]  # sorted entries: words under 0, runs under their length
    scores: dict[int, np.ndarray]  # log-frequency of each entry in each language


def _entries(codes: np.ndarray, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(kind, entry, number of its word) for words and for runs of every length."""
    yield 0, codes.view(np.int64), np.arange(len(codes))
    for size in range(LONGEST, 0, -1):
        yield size, *letter_grams(words, size, 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and runs by language, for blocks of (text, language number)."""
    for batch in batches:
        for row, texts in text_blocks(batch.column(0)):
            codes, text, order, bounds = text_pieces(texts, separator=PUNCTUATION)
            words = [text(i) for i in range(len(codes))]
            language = np.repeat(np.asarray(batch.column(1).slice(row, len(texts))), np.diff(bounds))
            kinds = list(_entries(codes, words))
            for one in np.unique(language):
                times = np.bincount(order[language == one], minlength=len(codes))
                for kind, entries, owner in kinds:
                    used = times[owner] > 0
                    distinct, place = np.unique(entries[used], return_inverse=True)
                    count = np.bincount(place, times[owner][used], len(distinct)).astype(np.int64)
                    yield pa.record_batch([pa.array(np.full(len(distinct), v, np.int64)) for v in (kind, one)]
                                          + [pa.array(distinct), pa.array(count)], ["kind", "language", "entry", "count"])


def _shares(sizes: dict[str, int]) -> dict[str, float]:
    """Share of each language's documents to learn from: all of the rare ones', equally many of the others."""
    left, shares = MAX_TRAINING_ROWS, {}
    for place, language in enumerate(sorted(sizes, key=sizes.get)):
        shares[language] = min(1.0, left / (len(sizes) - place) / sizes[language])
        left -= shares[language] * sizes[language]
    return shares


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Word and letter-run frequencies from documents outside the held-out bucket."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        (training_bucket("id") != HELD_OUT_BUCKET) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    shares = _shares(sizes)
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang"))
    limit = F.element_at(F.array(*[F.lit(int(shares[one] * (1 << 20))) for one in languages]), place.cast("int"))
    sample = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < limit).select("text", (place - 1).alias("language"))
    counts = (sample.mapInArrow(_count, "kind bigint, language bigint, entry bigint, count bigint")
              .groupBy("kind", "entry").pivot("language", list(range(len(languages)))).agg(F.sum("count")).fillna(0))
    counts = staged(counts, "language-counts")
    tables, scores = {}, {}
    for kind in range(LONGEST + 1):
        found = counts.filter(F.col("kind") == kind).toArrow().sort_by("entry")
        seen = np.stack([found[str(i)].to_numpy().astype(float) for i in range(len(languages))], axis=1) + SMOOTHING
        tables[kind] = found["entry"].to_numpy()
        scores[kind] = np.log(seen / seen.sum(axis=0)).astype(np.float32) if len(seen) else np.zeros((0, len(languages)), np.float32)
    return LanguageModel(languages, tables, scores)


def word_scores(model: LanguageModel, codes: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Log-frequency per language of each word, or the mean over its longest known letter runs."""
    scores = np.zeros((len(codes), len(model.languages)), np.float32)
    at, known = find_sorted(model.tables[0], codes.view(np.int64))
    scores[known] = model.scores[0][at[known]]
    left = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        if not len(left):
            break
        runs, owner = letter_grams([words[i] for i in left], size, 1)
        at, known = find_sorted(model.tables[size], runs)
        times = np.bincount(owner[known], minlength=len(left))
        for language in range(len(model.languages)):
            total = np.bincount(owner[known], model.scores[size][at[known], language], len(left))
            scores[left, language] = total / np.maximum(times, 1)
        left = left[times == 0]
    return scores


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
                codes, text, order, bounds = text_pieces(texts, separator=PUNCTUATION)
                if model.languages and len(codes):
                    scores = word_scores(model, codes, [text(i) for i in range(len(codes))])
                    total = np.vstack([np.zeros(len(model.languages)), np.cumsum(scores[order], axis=0, dtype=float)])
                    mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
                    chance = np.exp(mean - mean.max(axis=1, keepdims=True))
                    chance /= chance.sum(axis=1, keepdims=True)
                    for i, one in enumerate(texts):
                        if _LETTER.search(one.as_py() or ""):
                            best = int(np.argmax(chance[i]))
                            names[i], sure[i] = model.languages[best], chance[i, best]
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), pa.array(names, pa.string()), pa.array(sure)],
                                      ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(identify, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language per document, and whether its label was kept from training."""
    return identify_language(docs, learn_languages(docs)).select(
        F.col("id").alias("doc_id"), (training_bucket("id") == HELD_OUT_BUCKET).alias("held_out"), "lang_pred", "score")
