"""Byte-level BPE encoding and decoding in DuckDB, inside Spark tasks.

A split pattern cuts text into words, and each word's bytes merge on their own:
of all neighbouring pairs that the vocabulary joins, the one with the lowest
rank (the leftmost of equals) becomes one token, until none is left.  One
recursive query does this for all new words of a batch at once, on rows of
(word, position, token).  It takes a pass per merge, so the rare word beyond
``LONG_WORD`` bytes (a pasted image, say) goes to the tiktoken library, which
gives the same ids.  Decoding joins ids to their bytes and aggregates
them in order.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.piece_tokens import PieceTokens
from roadpulse.llm.word_codes import text_blocks, text_pieces
from roadpulse.llm.worker_memory import kept

#: How the published rank files split text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space beyond ASCII can belong to the same run as a space or line end
#: beside it, so texts with it are not cut there.
UNDIVIDED = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

LONG_WORD = 200
BATCH_BYTES = 8 << 20
WORDS_PER_QUERY = 50_000
MAX_WORDS = 800_000  # known at a time
MEMORY = "300MB"

MERGE_WORDS = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, false AS done FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, pos, token, before, merged << 32 | pos AS merge
            FROM (
                SELECT word, pos, token, lag(pos) OVER w AS before, token << 32 | lead(token) OVER w AS pair
                FROM parts WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos)
            ) LEFT JOIN merges USING (pair)
        ), best AS (SELECT word, min(merge) AS best, count(*) AS size FROM pairs GROUP BY word)
        SELECT word, pos, CASE WHEN pos = best & 4294967295 THEN best >> 32 ELSE token END, best IS NULL OR size = 2
        FROM pairs JOIN best USING (word)
        WHERE best IS NULL OR before IS NULL OR before <> best & 4294967295
    )
)
SELECT word, list(token ORDER BY pos) AS ids FROM parts WHERE done GROUP BY word ORDER BY word
"""

JOIN_BYTES = """
SELECT row, string_agg(latin, '' ORDER BY pos) AS latin
FROM ids JOIN vocabulary USING (token) GROUP BY row ORDER BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 text and a number per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteBpe:
    """A vocabulary in an in-memory DuckDB database of one thread."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(left << 32 | right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY})
        self._store("merges", pair=[p[0] for p in pairs], merged=[p[1] for p in pairs])
        self._store("vocabulary", token=list(ranks.values()), latin=[t.decode("latin-1") for t in ranks])

    def _store(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of each word's; a word that is a token needs no merging."""
        ids: list[np.ndarray] = []
        counts = np.ones(len(words), np.int64)
        for at in range(0, len(words), WORDS_PER_QUERY):
            part = words[at:at + WORDS_PER_QUERY]
            known = np.fromiter((self.ranks.get(w, -1) for w in part), np.int64, len(part))
            sizes = np.where(known < 0, np.fromiter(map(len, part), np.int64, len(part)), 0)
            long = {i: self.library.encode_ordinary(part[i].decode()) for i in np.flatnonzero(sizes > LONG_WORD).tolist()}
            sizes[list(long)] = 0
            letters = np.frombuffer(b"".join(w for w, size in zip(part, sizes.tolist()) if size), np.uint8)
            self._store("letters", word=np.repeat(np.arange(len(part)), sizes), token=self.letters[letters],
                        pos=np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            merged = self.db.sql(MERGE_WORDS).to_arrow_table()["ids"].combine_chunks()
            own = counts[at:at + len(part)]
            own[sizes > 0] = np.asarray(merged.value_lengths())
            own[list(long)] = [len(found) for found in long.values()]
            starts = np.cumsum(own) - own
            out = np.empty(own.sum(), np.int64)
            out[starts[known >= 0]] = known[known >= 0]
            out[np.repeat(sizes > 0, own)] = np.asarray(merged.flatten())
            for i, found in long.items():
                out[starts[i]:starts[i] + own[i]] = found
            ids.append(out)
        self.db.execute("DROP TABLE IF EXISTS letters")
        return np.concatenate(ids) if ids else np.empty(0, np.int64), counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Bytes of rows of ids; ``counts`` has the number of ids in each row."""
        self._store("ids", row=np.repeat(np.arange(len(counts)), counts), token=np.asarray(ids, np.int64), pos=np.arange(len(ids)))
        found = self.db.sql(JOIN_BYTES).to_arrow_table()
        self.db.execute("DROP TABLE ids")
        texts = [b""] * len(counts)
        for row, latin in zip(found["row"].to_pylist(), found["latin"].to_pylist()):
            texts[row] = latin.encode("latin-1")
        return texts


class _Coder:
    """Words met so far, each encoded and decoded once, with its ids as text.

    Texts are sequences of pieces, and pieces of words: ``pieces`` holds word
    numbers where other encoders hold ids.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.bpe, self.split, self.token_text = ByteBpe(ranks), regex.compile(SPLIT), [b"%d" % i for i in range(max(ranks.values()) + 1)]
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.start, self.count, self.ids = (np.empty(0, t) for t in (np.int64, np.int64, np.int32))
        self.written: list[bytes] = []
        self.decoded: list[bytes] = []
        self.pieces = PieceTokens(self._words_of)

    def _words_of(self, pieces: list[bytes]) -> list[list[int]]:
        number, words = self.number, [self.split.findall(p.decode()) for p in pieces]
        known = len(number)
        found = [[number.setdefault(w, len(number)) for w in own] for own in words]
        new = [w.encode() for w in islice(number, known, None)]
        ids, counts = self.bpe.encode_words(new)
        ends = np.cumsum(counts)
        self.start = np.concatenate((self.start, len(self.ids) + ends - counts))
        self.count = np.concatenate((self.count, counts))
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        self.decoded += self.bpe.decode(ids, counts)
        text = [self.token_text[i] for i in ids.tolist()]
        self.written += [b" ".join(text[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
        return found

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the texts' words, and the bounds of each text among them."""
        if len(self.number) > MAX_WORDS:
            self._clear()
        return self.pieces.tokens(text_pieces(texts, True, UNDIVIDED))

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the bounds of each text among them."""
        words, bounds = self.words(texts)
        counts = self.count[words]
        ends = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.start[words] - ends[:-1], counts)], ends[bounds]


def _coder(ranks: dict[bytes, int]) -> _Coder:
    """The worker's coder for a vocabulary."""
    return kept(("byte BPE", zlib.crc32(b" ".join(ranks))), lambda: _Coder(ranks))


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` of every text, without special tokens."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in batches:
            for row, texts in text_blocks(batch.column(1), BATCH_BYTES):
                ids, bounds = coder.tokens(texts)
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(ids))], ["id", "tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {id_type}, tokens array<int>")


def decode_texts(tokens: DataFrame, ranks_file: str, id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """``id`` and the ``bytes`` that each row's ids stand for."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _coder(ranks.value).bpe
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                tokens = part.column(1)
                found = bpe.decode(np.asarray(tokens.flatten()), np.asarray(tokens.value_lengths().fill_null(0), np.int64))
                yield pa.record_batch([part.column(0), pa.array(found, pa.binary())], ["id", "bytes"])

    id_type = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens")).mapInArrow(
        decode, f"id {id_type}, bytes binary")


def byte_bpe_report(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of what they decode to, per document."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in batches:
            for row, texts in text_blocks(batch.column(1), BATCH_BYTES):
                words, bounds = coder.words(texts)
                counts = np.concatenate(([0], np.cumsum(coder.count[words])))[bounds]
                digests = [[], []]
                for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = words[begin:end].tolist()
                    digests[0].append(sha256(b" ".join(map(coder.written.__getitem__, own))).hexdigest())
                    digests[1].append(sha256(b"".join(map(coder.decoded.__getitem__, own))).hexdigest())
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), pa.array(np.diff(counts)), *map(pa.array, digests)],
                                      ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
