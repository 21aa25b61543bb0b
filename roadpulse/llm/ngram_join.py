"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document is the set of its distinct runs of five words.  Two documents link
when their sets' intersection is at least 80 % of the union; linked documents
form a component, named by its smallest id.

The join is a prefix filter.  All n-grams get one order, rare ones first; two
sets that overlap enough must share an n-gram among the first fifth of each.
Only those prefixes are shuffled, by n-gram.  Documents that meet there are
compared by set size and by the positions of the shared n-gram, and every
pair that may still link is verified once on its texts, after a cheaper bound
on the overlap (a suffix filter).

Large groups of copies do not multiply into pairs:

* equal sets count as one document from the start;
* where many documents share an n-gram, each is first paired with its
  neighbour and with the group's centre (the document with the fewest rarer
  n-grams, so the fewest edits); after that, only documents of different
  components are compared, with ever more of the others, until none is left.

N-gram frequencies are counted in a table of fixed size, so its broadcast does
not grow with the data.  The order may therefore be off for some n-grams,
which costs time but never a link, as any common order is valid.

Null and empty texts have no n-grams and link with nothing; a text with fewer
words than an n-gram is one n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import staged
from roadpulse.llm.word_codes import WHITE_SPACE, mix, shingle_sets, text_blocks, word_codes

WORDS = 5
PERCENT = 80           # intersection of the union, for a link
FREQUENCY_BITS = 20    # size of the table of n-gram counts
SMALL_GROUP = 8        # documents sharing an n-gram that are compared at once
FLUSH = 1 << 20        # candidate pairs held before they are passed on
PARTNERS, WIDER = 2, 16  # others a document meets in a large group, and their growth per round


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """(ids, n-gram sets) of batches with an id and a text column."""
    for batch in batches:
        for row, texts in text_blocks(batch.column(1)):
            yield batch.column(0).slice(row, len(texts)), shingle_sets(word_codes(texts, WHITE_SPACE), WORDS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit digest of every set, then the task's n-gram counts by table slot."""
    names = ["id", "size", "high", "low", "slot", "count"]
    counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for ids, sets in _sets(batches):
        digests = np.zeros((2, len(sets)), np.uint64)
        for i, grams in enumerate(sets):
            digests[0, i] = grams.sum(dtype=np.uint64)
            digests[1, i] = mix(grams).sum(dtype=np.uint64)
        slots = np.concatenate(sets) >> np.uint64(64 - FREQUENCY_BITS)
        counts += np.bincount(slots.astype(np.int64), minlength=len(counts))
        none = pa.nulls(len(sets), pa.int64())
        yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[0].view(np.int64)),
                               pa.array(digests[1].view(np.int64)), none, none], names)
    used = np.flatnonzero(counts)
    for at in range(0, len(used), 1 << 16):
        slots = used[at:at + (1 << 16)]
        none = pa.nulls(len(slots), pa.int64())
        yield pa.record_batch([none, none, none, none, pa.array(slots), pa.array(counts[slots])], names)


def _prefixes(rarity) -> Callable:
    """Every set's size and prefix, rare n-grams first."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.frombuffer(rarity.value, np.uint8)
        for ids, sets in _sets(batches):
            heads = []
            for grams in sets:
                kept = len(grams) - -(-PERCENT * len(grams) // 100) + 1 if len(grams) else 0
                common = classes[(grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                heads.append(grams[np.argsort(common, kind="stable")[:kept]].view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(h) for h in heads])))
            grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(heads)))
            yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()), grams], ["id", "size", "grams"])
    return make


def _may_link(size_a, place_a, size_b, place_b):
    """Length and positional filters, from set sizes and the places of a shared n-gram."""
    needed = -(-PERCENT * (size_a + size_b) // (100 + PERCENT))
    reachable = np.minimum(size_a - place_a, size_b - place_b)
    return (100 * np.minimum(size_a, size_b) >= PERCENT * np.maximum(size_a, size_b)) & (reachable >= needed)


class _Pairs:
    """Candidate pairs, each passed on once per flush."""

    def __init__(self):
        self.held, self.size = [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = a != b
        self.held.append(np.stack([np.minimum(a, b)[apart], np.maximum(a, b)[apart]], axis=1))
        self.size += len(self.held[-1])
        if self.size > FLUSH:
            self.held = [np.unique(np.concatenate(self.held), axis=0)]
            self.size = len(self.held[0])

    def take(self) -> np.ndarray:
        pairs = np.unique(np.concatenate(self.held), axis=0) if self.held else np.empty((0, 2), np.int64)
        self.held, self.size = [], 0
        return pairs


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by their first column, cut where that column changes."""
    rest = None
    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut:
            yield [c[:cut] for c in columns]
        rest = [c[cut:] for c in columns]
    if rest is not None and len(rest[0]):
        yield rest


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within small groups; in large ones, pairs of neighbours and with the centre.

    The members of large groups follow as they are, for ``_far_pairs``.
    """
    pairs = _Pairs()
    for gram, size, place, ids in _groups(batches):
        starts = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
        members = np.diff(np.append(starts, len(gram)))
        small = np.repeat(members <= SMALL_GROUP, members)
        for step in range(1, min(SMALL_GROUP, len(gram))):
            a = np.flatnonzero((gram[:-step] == gram[step:]) & (small[step:] | (step == 1)))
            a = a[_may_link(size[a], place[a], size[a + step], place[a + step])]
            pairs.add(ids[a], ids[a + step])
        b = np.flatnonzero(~small)
        centres = np.lexsort((ids, place, gram))[starts]
        a = np.repeat(centres, members)[b]
        ok = _may_link(size[a], place[a], size[b], place[b])
        pairs.add(ids[a[ok]], ids[b[ok]])
        yield pa.record_batch([pa.array(c[b]) for c in (gram, size, place, ids)] + [pa.nulls(len(b), pa.int64())],
                              ["gram", "size", "place", "a", "b"])
        if pairs.size > FLUSH // 2:
            yield _with_group(pairs.take())
    yield _with_group(pairs.take())


def _with_group(pairs: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(pairs), pa.int64())
    return pa.record_batch([none, none, none, *_pair_batch(pairs).columns], ["gram", "size", "place", "a", "b"])


def _far_pairs(partners: int) -> Callable:
    """Pairs of a group whose documents are not yet in one component.

    A document outside the group's main component meets the ``partners`` most
    central documents of other components.  A row without ids tells that there
    are more.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, more = _Pairs(), False
        for gram, size, place, ids, component in _groups(batches):
            ends = np.append(np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram))
            for start, end in zip(np.concatenate(([0], ends[:-1])), ends):
                own = component[start:end]
                values, counts = np.unique(own, return_counts=True)
                s, p, i = size[start:end], place[start:end], ids[start:end]
                for one in np.flatnonzero(own != values[np.argmax(counts)]):
                    other = np.flatnonzero(_may_link(s, p, s[one], p[one]) & (own != own[one]))
                    if len(other) > partners:
                        other, more = other[np.lexsort((i[other], p[other]))[:partners]], True
                    pairs.add(np.full(len(other), i[one]), i[other])
                    if pairs.size > FLUSH // 2:
                        yield _pair_batch(pairs.take())
        yield _pair_batch(pairs.take())
        if more:
            yield pa.record_batch([pa.nulls(1, pa.int64())] * 2, ["a", "b"])
    return make


def _pair_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verifies pairs (a, b, text_a, text_b) on their whole texts."""
    for batch in batches:
        pair = batch.select([0, 1])
        for row, texts in text_blocks(batch.column(2)):
            left = shingle_sets(word_codes(texts, WHITE_SPACE), WORDS)
            keep = []
            for i, one in enumerate(left):
                other = shingle_sets(word_codes(batch.column(3).slice(row + i, 1), WHITE_SPACE), WORDS)[0]
                needed = -(-PERCENT * (len(one) + len(other)) // (100 + PERCENT))
                if _overlap_bound(one, other) >= needed and len(np.intersect1d(one, other, True)) >= needed:
                    keep.append(row + i)
            yield pair.take(pa.array(keep, pa.int64()))


def _overlap_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Suffix filter: sets cannot share more than their smaller part in each of 16 ranges."""
    steps = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    parts = [np.diff(np.concatenate(([0], np.searchsorted(s, steps), [len(s)]))) for s in (one, other)]
    return int(np.minimum(*parts).sum())


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that link, each verified once."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return staged(rows.mapInArrow(_linked, "a bigint, b bigint"), "verified-links")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    Ids are integers.  Rows that repeat an id are one document that may have
    several texts; rows without an id keep a null component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    read = staged(rows.mapInArrow(
        _signatures, "id bigint, size bigint, high bigint, low bigint, slot bigint, count bigint"), "n-gram-signatures")
    documents = read.filter("slot is null").select("id", "size", "high", "low")

    slots = (read.filter("slot is not null").groupBy("slot").agg(F.sum("count").alias("count"))
             .select("slot", (4 * F.log2(1 + F.col("count"))).cast("tinyint").alias("rarity")).toArrow())
    classes = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    classes[np.asarray(slots["slot"])] = np.asarray(slots["rarity"])
    rarity = spark.sparkContext.broadcast(classes.tobytes())

    same = staged(documents.filter("size > 0 and id is not null").groupBy("size", "high", "low")
                  .agg(F.min("id").alias("first")), "equal-sets")
    heads = rows.mapInArrow(_prefixes(rarity), "id bigint, size bigint, grams array<bigint>")
    entries = (heads.join(same.select(F.col("first").alias("id")), "id", "left_semi")
               .select("size", "id", F.posexplode("grams").alias("place", "gram"))
               .select("gram", "size", F.col("place").cast("long").alias("place"), "id"))

    met = staged(entries.repartition("gram").sortWithinPartitions("gram", "size", "id")
                 .mapInArrow(_near_pairs, "gram bigint, size bigint, place bigint, a bigint, b bigint"), "n-gram-groups")
    pairs = staged(met.filter("b is not null").select("a", "b").distinct(), "near-pairs")
    crowded = met.filter("b is null").select("gram", "size", "place", F.col("a").alias("id"))
    wanted = met.select(F.explode(F.array("a", "b")).alias("id")).filter("id is not null").distinct()
    texts = staged(rows.join(wanted, "id", "left_semi"), "candidate-texts")

    links, partners = _verify(pairs, texts), PARTNERS
    while True:
        joined = connected_components(links)
        placed = crowded.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
            "gram", "size", "place", "id", F.coalesce("component", "id").alias("component"))
        apart = staged(placed.repartition("gram").sortWithinPartitions("gram", "size", "id")
                       .mapInArrow(_far_pairs(partners), "a bigint, b bigint").distinct()
                       .join(pairs, ["a", "b"], "left_anti"), "far-pairs")
        fresh = apart.filter("a is not null")
        complete = apart.filter("a is null").isEmpty()
        if not fresh.isEmpty():
            found = _verify(fresh, texts)
            links, pairs = links.unionByName(found), pairs.unionByName(fresh)
            if complete and not found.isEmpty():
                joined = connected_components(links)
        if complete:
            break
        partners *= WIDER

    named = same.join(joined, F.col("first") == F.col("node"), "left").select(
        "size", "high", "low", F.coalesce("component", "first").alias("component"))
    return (documents.join(named, ["size", "high", "low"], "left")
            .select("id", F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a kept document (the smallest id of its component)."""
    found = find_near_duplicates(docs, id_col, text_col)
    repeats = found.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(repeats, id_col, "left_anti").select(*docs.columns)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Set size and component of every document."""
    return find_near_duplicates(docs).withColumnRenamed("id", "doc_id")
