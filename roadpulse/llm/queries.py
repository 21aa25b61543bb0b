"""Ready-made jobs over a dataset folder, one per operator.

Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.byte_bpe import byte_bpe_report
from roadpulse.llm.decontamination import decontamination_report
from roadpulse.llm.language import language_report
from roadpulse.llm.main_text import main_text_report
from roadpulse.llm.ngram_join import near_duplicate_report
from roadpulse.llm.personal_data import personal_data_report
from roadpulse.llm.quality_rules import quality_report
from roadpulse.llm.secret_scan import secret_report
from roadpulse.llm.sharding import shard_report
from roadpulse.llm.tables import read_table
from roadpulse.llm.token_alignment import alignment_report
from roadpulse.llm.token_files import token_file_report
from roadpulse.llm.toxicity import toxicity_report


def _documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return read_table(spark, folder, "documents", "doc_id", "text", *more)


def tokenizer_path(name: str) -> str:
    """A file of the public tokenizers' folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, digest and spans."""
    return personal_data_report(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    return quality_report(_documents(spark, folder), read_table(spark, folder, "labels", "doc_id", "quality"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_report(_documents(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, digest and spans."""
    return secret_report(_documents(spark, folder))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return shard_report(_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination_report(_documents(spark, folder), read_table(spark, folder, "benchmark", "item_id", "text"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_report(_documents(spark, folder, "lang"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    return token_file_report(_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to."""
    return byte_bpe_report(_documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_report(_documents(spark, folder), read_table(spark, folder, "labels", "doc_id", "toxic"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text_report(read_table(spark, folder, "pages", "page_id", "url", "html"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document."""
    return alignment_report(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
