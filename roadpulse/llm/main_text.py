"""The main text of web pages.

Gradient-boosted trees judge every block of a page from its subtree (length,
links, sentences), its place among its siblings, its depth and the words in its
markup.  They learn from practice pages (``page_layouts``).  A page's blocks are then
decided together: a block can only be kept inside kept ones, and of all such
choices the one with the highest total log-odds wins, so a strong article holds
on to its short paragraphs and a rejected sidebar goes as a whole.

A null or empty page, and one without text, has an empty main text.  Every page
gives one row, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.dom import Block, page_blocks
from roadpulse.llm.page_layouts import MARK, PARTS, practice_page
from roadpulse.llm.tables import staged
from roadpulse.session import new_work_dir

PRACTICE_PAGES = 5000
TREES, TREE_DEPTH = 25, 4
PAGES_AT_ONCE = 500

_PART_OF = {word: 1 << k for k, words in enumerate(PARTS.values()) for word in words.split()}
_KINDS = [{"p"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"li", "dd", "dt"}, {"td", "th", "tr", "table"}, {""}]


@lru_cache(10_000)
def _parts_named(tag: str, names: tuple[str, ...]) -> int:
    """One bit for each part of a page that the markup names."""
    bits = _PART_OF.get(tag, 0)
    for name in names:
        bits |= _PART_OF.get(name, 0)
    return bits


class Trees(NamedTuple):
    """Boosted regression trees, one row each; node k's children are ``child[k]`` and the one after it."""
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, threshold, child, value in zip(*self):
            node = np.zeros(len(features), np.int64)
            for _ in range(TREE_DEPTH):
                step = features[rows, feature[node]] > threshold[node]
                node = np.where(child[node] > 0, child[node] + step, node)
            total += value[node]
        return 2 * total


class _Forest:
    """Blocks of several pages as arrays, with the pages' blocks one after the other."""

    def __init__(self, pages: list[list[Block]]):
        starts = np.cumsum([0, *map(len, pages)])
        blocks = [b for page in pages for b in page]
        parent, depth = (np.array(x, np.int64) for x in zip(*((b.parent, b.depth) for b in blocks)))
        self.page = np.repeat(np.arange(len(pages)), np.diff(starts))
        self.parent = np.where(parent < 0, np.arange(len(blocks)), parent + starts[self.page])
        self.blocks, self.depth = blocks, depth
        self.levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]

    def subtree_sums(self, own: np.ndarray) -> np.ndarray:
        total = own.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(total, self.parent[level], total[level])
        return total

    def features(self) -> np.ndarray:
        """What the trees see of each block."""
        blocks, parent, page = self.blocks, self.parent, self.page
        own = np.array([(len(b.text), b.link_chars, b.text.count(" ") + 1, b.text.count("."), bool(b.text)) for b in blocks], np.float64)
        chars, links, words, stops, runs = self.subtree_sums(own).T
        size = self.subtree_sums(np.ones(len(blocks)))
        named = np.array([_parts_named(b.tag, b.names) for b in blocks], np.int64)
        for level in self.levels:  # a block without a telling name is part of what its parent is part of
            named[level] = np.where(named[level] > 0, named[level], named[parent[level]])
        # Siblings are next to each other once sorted by parent; the page order stays within.
        order = np.argsort(parent, kind="stable")
        order = order[parent[order] != order]
        first = np.searchsorted(parent[order], parent[order])
        count, place, share, before, after = np.ones(len(blocks)), np.zeros(len(blocks)), np.ones(len(blocks)), np.ones(len(blocks)), np.ones(len(blocks))
        count[order] = np.searchsorted(parent[order], parent[order], "right") - first
        place[order] = np.arange(len(order)) - first
        density = links / np.maximum(chars, 1)
        share[order] = chars[order] / np.maximum(chars[parent[order]], 1)
        together = parent[order][1:] == parent[order][:-1]
        before[order[1:]] = np.where(together, density[order[:-1]], 1)
        after[order[:-1]] = np.where(together, density[order[1:]], 1)
        whole = np.zeros(page.max() + 1)
        whole[page[self.depth == 0]] = chars[self.depth == 0]
        bits = 1 << np.arange(len(PARTS))
        tags = np.array([[b.tag in kind for kind in _KINDS] for b in blocks])
        return np.column_stack((
            np.log1p(chars), density, chars / np.maximum(whole[page], 1), share, self.depth, np.log1p(count),
            place / count, np.log1p(size), words / np.maximum(runs, 1), stops / np.maximum(words, 1), before, after,
            density[parent], np.log1p(chars[parent]), (named[:, None] & bits) > 0, tags))

    def kept(self, log_odds: np.ndarray) -> np.ndarray:
        """The best choice of blocks in which no kept block lies in a rejected one; the body is always kept."""
        inside, outside = log_odds / 2, self.subtree_sums(-log_odds / 2)
        for level in reversed(self.levels):
            np.add.at(inside, self.parent[level], np.maximum(inside[level], outside[level]))
        kept = inside > outside
        kept[self.depth == 0] = True
        for level in self.levels:
            kept[level] &= kept[self.parent[level]]
        return kept


def train_trees(spark: SparkSession, practice_pages: int = PRACTICE_PAGES) -> Trees:
    """Trees learned from that many practice pages."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            forest = _Forest([page_blocks(practice_page(int(seed))) for seed in batch["id"]])
            main = forest.subtree_sums(np.array([MARK in b.text for b in forest.blocks])) > 0
            forest.blocks = [b._replace(text=b.text.replace(MARK, "")) for b in forest.blocks]
            yield pd.DataFrame({"values": list(forest.features()), "label": main.astype(float)})

    rows = staged(spark.range(practice_pages, numPartitions=8).mapInPandas(examples, "values array<double>, label double"),
                  "practice-blocks").select(array_to_vector("values").alias("features"), "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=7, maxMemoryInMB=512).fit(rows)
    path = new_work_dir(spark, "block-trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    return _as_arrays(nodes, model.treeWeights)


def _as_arrays(nodes: pd.DataFrame, weights: list[float]) -> Trees:
    """Spark's saved trees, at most 2 ** (TREE_DEPTH + 1) - 1 nodes each, with siblings side by side."""
    shape = (len(weights), 2 ** (TREE_DEPTH + 1) - 1)
    trees = Trees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape))
    for tree, own in nodes.groupby("treeID"):
        rows, places, free = own.set_index("id"), {0: 0}, 1
        for number in rows.index:  # a node comes before its children
            row, place = rows.loc[number], places[number]
            trees.value[tree, place] = row["prediction"] * weights[tree]
            if row["leftChild"] >= 0:
                places[row["leftChild"]], places[row["rightChild"]] = free, free + 1
                trees.child[tree, place] = free
                trees.feature[tree, place] = row["split"]["featureIndex"]
                trees.threshold[tree, place] = row["split"]["leftCategoriesOrThreshold"][0]
                free += 2
    return trees


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """Kept blocks of each page, one line each."""
    if not pages:
        return []
    forest = _Forest([page_blocks(html or "") for html in pages])
    lines: list[list[str]] = [[] for _ in pages]
    kept = forest.kept(trees.log_odds(forest.features()))
    for i in np.flatnonzero(kept):
        if forest.blocks[i].text:
            lines[forest.page[i]].append(forest.blocks[i].text)
    return ["\n".join(own) for own in lines]


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the column of that name and of the markup."""
    trees = pages.sparkSession.sparkContext.broadcast(train_trees(pages.sparkSession))
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(row, PAGES_AT_ONCE)
                texts = main_texts(part.column(len(others)).to_pylist(), trees.value)
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], [*others, "text"])

    kept = pages.select(*others)
    schema = kept.schema.add("text", "string")
    return pages.select(*others, F.col(html_col).alias("html")).mapInArrow(extract, schema)


def main_text_report(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
