"""From raw documents to training shards of token ids, in five stages.

Each stage takes (spark, docs, tables_dir), with the documents that the stage before it
kept, and returns the documents it keeps with their columns.  The last one returns blocks
of token ids.  Every stage's result is written as Parquet and read again, so a later
failure never repeats an earlier stage within a run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.llm.contamination import without_contamination
from wafertrace.llm.language import in_known_language
from wafertrace.llm.mixing import mixed_documents
from wafertrace.llm.near_duplicates import one_of_each
from wafertrace.llm.shared import read_table, stored
from wafertrace.llm.token_files import id_blocks


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones.  Null texts and texts without letters go; an empty table stays empty."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the least id.  Documents without words all stay."""
    return one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no exact or edited copy of a benchmark item.  Null texts hold none."""
    return without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' weights; n_chars follows a text that was cut."""
    mixed = mixed_documents(docs)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Compressed blocks of the documents' token ids.  A null text is empty: it has an end id only."""
    return id_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send all documents through the stages; returns the blocks of token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
