"""Aligning the tokens of two tokenizers on the bytes they stand for.

Every text is encoded by a byte-level BPE (A) and a sentencepiece model (B),
which puts a space before it; A gets the same space.  Where a token of both
ends, a group ends.  An A and a B token are linked when they share bytes, and
a link counts for more the oftener its two ids are linked in the whole corpus:
the pairs that a vocabulary transfer would map onto each other.

Neither tokenizer joins text across the start of white space before a word, so
a task cuts its texts there and aligns each distinct piece of a block of
documents once.  It writes a row per document and a row per id pair linked in
the block; Spark adds up the pairs of all blocks, joins the sums back to each
block's own pairs, and brings these together with the block's documents.  No row
holds more than a document's pairs, and no table of pairs is ever held whole.

Null and empty texts have no tokens, nor have texts that B does not encode
byte for byte.  Rows with equal ids are kept apart.  An empty table gives no
rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadpulse.llm.byte_bpe import SPLIT, UNDIVIDED
from roadpulse.llm.merge_path import overlaps
from roadpulse.llm.tables import staged
from roadpulse.llm.word_codes import text_blocks, text_pieces

#: B has tokens with these line ends inside, so texts with them stay whole.
WHOLE = re.compile(UNDIVIDED.pattern + rb"|[\x0b-\x0d]")
BLOCK_BYTES = 2 << 20
DOC_FIELDS = "n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string"


def byte_level_vocabulary(definition: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE in the tokenizers library's format.

    Such files write a byte that is no visible Latin-1 character as the next
    character from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    model = json.loads(definition)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


class _Tokenizers:
    """Both tokenizers of a worker, with the bytes and the written form of every id."""

    def __init__(self, definition: str, pieces: bytes):
        ranks = byte_level_vocabulary(definition)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.space = self.b.piece_to_id("▁")
        size = max(ranks.values()) + 1
        self.a_size = np.zeros(size, np.int64)
        self.a_size[list(ranks.values())] = [len(t) for t in ranks]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.b_size = np.array([len(t) for t in self.b_bytes], np.int64)
        self.a_text, self.b_text = (np.array([b"%d" % i for i in range(n)], object) for n in (size, len(self.b_bytes)))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_b(self, text: str) -> list[int]:
        """B's ids; the space that B puts before a text stands for the text's own."""
        if text == " ":
            return [self.space]
        if text[0] == " ":
            return self.b.encode(text[1:])
        return self.b.encode(text)[1:]  # a tab or line end, which never joins the space


class _Alignment:
    """Tokens, groups and links of distinct pieces; piece k has entries ``bounds[k]:bounds[k + 1]``."""

    def __init__(self, tokenizers: _Tokenizers, pieces: list[bytes]):
        t, texts = tokenizers, [p.decode() for p in pieces]
        a, b = [t.a.encode_ordinary(p) for p in texts], [t.encode_b(p) for p in texts]
        self.valid = np.array([b"".join(map(t.b_bytes.__getitem__, ids)) == p for ids, p in zip(b, pieces)], bool)
        keep = self.valid.tolist()
        a_count, b_count = (np.array([len(ids) if ok else 0 for ids, ok in zip(side, keep)], np.int64) for side in (a, b))
        a_ids, b_ids = (np.fromiter((i for ids, ok in zip(side, keep) if ok for i in ids), np.int64, n.sum())
                        for side, n in ((a, a_count), (b, b_count)))
        found = overlaps(np.cumsum(t.a_size[a_ids]), np.cumsum(t.b_size[b_ids]))
        a_bounds = np.concatenate(([0], np.cumsum(a_count)))
        link_bounds = np.searchsorted(found.a, a_bounds)
        groups = np.concatenate((found.a_group, [found.a_group[-1] + 1 if len(a_ids) else 0]))[a_bounds]
        self.counts = np.stack((a_count, b_count, np.diff(groups), np.diff(link_bounds)))
        self.bounds, self.links = link_bounds, a_ids[found.a] << 32 | b_ids[found.b]
        self.written = self._written(t, a_ids, b_ids, found.a_group, found.b_group, a_bounds + np.concatenate(([0], np.cumsum(b_count))))

    @staticmethod
    def _written(t: _Tokenizers, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                 bounds: np.ndarray) -> list[bytes]:
        """Each piece's groups as ``a1,a2|b1;``: ids with the mark that follows them."""
        out = np.empty((len(a) + len(b), 2), object)
        for ids, own, other, text, end, before in ((a, a_group, b_group, t.a_text, b"|", "left"),
                                                   (b, b_group, a_group, t.b_text, b";", "right")):
            place = np.arange(len(ids)) + np.searchsorted(other, own, before)
            out[place, 0] = text[ids]
            out[place, 1] = np.where(np.append(own[1:] != own[:-1], True)[:len(ids)], end, b",").astype(object)
        flat = out.reshape(-1).tolist()
        return [b"".join(flat[s:e]) for s, e in zip((2 * bounds[:-1]).tolist(), (2 * bounds[1:]).tolist())]


def _align_block(tokenizers: _Tokenizers, ids: pa.Array, texts: pa.Array, block: int) -> Iterator[dict[str, pa.Array]]:
    """Columns of a block's documents, then of the id pairs linked in them."""
    empty = np.asarray(pc.equal(pc.binary_length(texts).fill_null(0), 0))
    space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    pieces = text_pieces(pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), none), True, WHOLE)
    found = _Alignment(tokenizers, [pieces.text(k) for k in range(len(pieces.codes))])
    refused = np.concatenate(([0], np.cumsum(~found.valid[pieces.order])))[pieces.bounds]
    blank = empty | (np.diff(refused) > 0)
    kept = np.repeat(~blank, np.diff(pieces.bounds))
    order = pieces.order[kept]
    bounds = np.concatenate(([0], np.cumsum(kept)))[pieces.bounds]
    sums = [np.diff(np.concatenate(([0], np.cumsum(c[order])))[bounds]) for c in found.counts]
    digests = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        written = b"".join(map(found.written.__getitem__, order[begin:end].tolist()))
        digests.append(sha256(written[:-1]).hexdigest() if written else "")
    docs = pa.StructArray.from_arrays([ids, *map(pa.array, sums), pa.array(digests, pa.string())],
                                      ["id", *(f.split(":")[0] for f in DOC_FIELDS.split(","))])
    pairs, number = np.unique(found.links, return_inverse=True)
    sizes = np.diff(found.bounds)[order]
    ends = np.cumsum(sizes)
    place = np.arange(sizes.sum()) + np.repeat(found.bounds[order] - ends + sizes, sizes)
    doc = np.repeat(np.arange(len(ids)), np.diff(np.concatenate(([0], ends))[bounds]))
    own, times = np.unique(doc << 32 | number[place], return_counts=True)
    own_bounds = np.searchsorted(own, np.arange(len(ids) + 1) << 32)
    own &= 0xFFFFFFFF
    yield {"block": pa.array(np.full(len(ids), block)), "doc": docs,
           "own": _lists(own.astype(np.int32), own_bounds), "times": _lists(times, own_bounds)}
    links = np.bincount(own, times, len(pairs)).astype(np.int64)
    yield {"block": pa.array(np.full(len(pairs), block)), "number": pa.array(np.arange(len(pairs), dtype=np.int32)),
           "pair": pa.array(pairs), "links": pa.array(links)}


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _score_block(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Documents of a block with the scores of their links, from the corpus-wide counts of its pairs."""
    fields = docs["doc"].combine_chunks().flatten()
    own, times = (docs[name].combine_chunks() for name in ("own", "times"))
    bounds = np.concatenate(([0], np.cumsum(np.asarray(own.value_lengths(), np.int64))))
    own, times, number = np.asarray(own.flatten()), np.asarray(times.flatten()), counts["number"].to_numpy()
    for name in ("best", "total"):
        of_pair = np.zeros(len(number), np.int64)
        of_pair[number] = counts[name].to_numpy()
        fields.append(pa.array(np.diff(np.concatenate(([0], np.cumsum(of_pair[own] * times)))[bounds])))
    return pa.table(fields, ["doc_id", *(f.split(":")[0] for f in DOC_FIELDS.split(",")), "n_best", "count_sum"])


def aligned_blocks(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Aligned documents, and the id pairs (A << 32 | B) of each block with their number of links.

    A document's row has the numbers of its ``own`` pairs in the block and the
    ``times`` each is linked; its ``pair`` is null, as ``doc`` is in a pair's row.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = T.StructType.fromDDL(f"block bigint, doc struct<id:{id_type},{DOC_FIELDS}>, own array<int>, "
                                  "times array<bigint>, number int, pair bigint, links bigint")
    layout = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _Tokenizers(*files.value)  # goes with the task, so that idle workers hold nothing
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, texts in text_blocks(batch.column(1), BLOCK_BYTES):
                for columns in _align_block(tokenizers, batch.column(0).slice(row, len(texts)), texts, block):
                    size = len(columns["block"])
                    yield pa.record_batch([columns.get(f.name, pa.nulls(size, f.type)) for f in layout], layout.names)
                block += 1

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair``, its ``total`` of links in the whole corpus, and whether its B id has no ``best`` partner above it."""
    totals = staged(blocks.filter(F.col("pair").isNotNull()).groupBy("pair").agg(F.sum("links").alias("total")),
                    "token-pairs").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    return totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))


def alignment_report(docs: DataFrame, byte_bpe_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus."""
    blocks = staged(aligned_blocks(docs, byte_bpe_file, piece_file), "aligned-blocks")
    counts = (blocks.select(F.col("block").alias("of_block"), "number", "pair").join(pair_counts(blocks), "pair")
              .select("of_block", "number", "best", "total"))
    own = blocks.filter(F.col("pair").isNull()).select("block", "doc", "own", "times")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return own.groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(
        _score_block, f"doc_id {id_type}, {DOC_FIELDS.replace(':', ' ')}, n_best bigint, count_sum bigint")
