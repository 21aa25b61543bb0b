"""Tokenized text as Parquet files for training.

Documents are written in ascending id order, one row each, their token ids as
a list column.  Ids are dictionary-encoded (a vocabulary below 65,536 takes 16
bits an id before compression); row groups and pages are small enough that a
reader with a filter on ``id`` or ``first_token`` skips most of them by the
page index, and one that needs lengths only never touches the ids.

A null text is empty and has the end id alone.  An empty table gives no rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadpulse.llm.piece_tokens import PieceTokens
from roadpulse.llm.word_codes import text_blocks, text_pieces
from roadpulse.llm.worker_memory import kept
from roadpulse.session import new_work_dir

FILE_OPTIONS = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

#: Marks that may compose with the letter before them, and the start of a
#: special token: texts with them are encoded in one go.
UNDIVIDED = re.compile(rb"\xcc[\x80-\xbf]|\xcd[\x80-\xaf]|<\|")
#: A word of Latin letters and the ASCII marks after it: two units that the
#: tokenizer's own steps would leave as they are but for lower-casing.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
PLAIN = re.compile(rf"([{LETTERS}]+)([!-&(-/:;=-@\[-`{{-~]*)")

def _encoder(definition: str) -> PieceTokens:
    """An encoder for a tokenizer definition."""
    tokenizer = Tokenizer.from_str(definition)
    model, bytewise = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {c: bytewise.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
    marks: dict[str, list[int]] = {"": []}

    def encode(pieces: list[bytes]) -> list[list[int]]:
        texts = [p.decode() for p in pieces]
        found: list[list[int]] = [[]] * len(texts)
        rest = []
        for i, text in enumerate(texts):
            if text.isascii() and text.isalpha():
                found[i] = [t.id for t in model.tokenize(text.lower())]
            elif plain := PLAIN.fullmatch(text):
                word, after = plain.groups()
                if after not in marks:
                    marks[after] = [t.id for t in model.tokenize(after)]
                low = word.lower() if word.isascii() else word.lower().translate(letters)
                found[i] = [t.id for t in model.tokenize(low)] + marks[after]
            else:
                rest.append(i)
        for i, e in zip(rest, tokenizer.encode_batch([texts[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        return found

    return PieceTokens(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write ``id``, ``n_tokens``, ``first_token`` and ``tokens`` to ``path``.

    ``first_token`` counts the ids before a document within its ``file``.  The
    tokenizer must lower-case and split at white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        encoder, written = kept(("token files", zlib.crc32(text.encode())), lambda: _encoder(text)), 0
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                ids, bounds = encoder.tokens(text_pieces(texts, False, UNDIVIDED))
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch([
                    batch.column(0).slice(row, len(texts)), pa.array(np.diff(bounds)), pa.array(written + bounds[:-1]),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                    ["id", "n_tokens", "first_token", "tokens"])
                written += len(ids)

    id_type = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, f"id {id_type}, n_tokens bigint, first_token bigint, tokens array<int>")
     .withColumn("file", F.spark_partition_id())
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids in all documents before."""
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "file").withColumn("start", F.col("offset") + F.col("first_token"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids, bounds = np.asarray(tokens.values), np.asarray(tokens.offsets)
        digests = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch([*batch.columns[:3], pa.array(digests, pa.int64())], [*batch.schema.names[:3], "ids_crc32"])


def token_file_report(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Where each document's ids stand, their number and a checksum, from files written and read back."""
    path = new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file, end_id)
    rows = read_token_files(docs.sparkSession, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "tokens")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_digests, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
