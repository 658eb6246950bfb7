"""Token counts: an exact histogram of encoded document lengths.

Documents are encoded once and counted by their length in tokens.  Sums from each
length upwards then answer, for every context limit, how many documents and tokens
are longer, which share of documents fits, and how many tokens stay if longer
documents are cut.  The histogram has one row per distinct length, so it stays
small; no later question reads the texts again.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafertrace.llm.shared import read_table, stored

#: How a text is split before its pieces are encoded (the rank files' own rule).
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths summed together before the sums over all longer documents are taken.
GROUP_WIDTH = 1024


@functools.lru_cache(maxsize=1)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """(n_tokens, n_documents): how many documents have each encoded length.

    A null text has length 0.  An empty table gives no rows.  ``ranks_file`` must be
    readable under the same path on every machine.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_file).encode_ordinary
        for batch in batches:
            found = [len(encode(t.as_py())) if t.is_valid else 0 for t in batch.column(0)]
            yield pa.record_batch({"n_tokens": pa.array(found, pa.int64())})

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(lengths, "n_tokens long")
    return counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at each length of the histogram.

    ``documents_from`` and ``tokens_from`` cover the documents of this length or
    more; ``share_within`` is the share of documents of at most this length (the
    quantile it stands for); ``tokens_if_cut`` is what stays of all tokens if every
    document is cut at this length.  The totals for a limit between two lengths
    follow from the next longer row: tokens_if_cut = total - tokens_from + limit * documents_from.
    """
    rows = histogram.withColumn("_group", F.floor(F.col("n_tokens") / GROUP_WIDTH))
    groups = rows.groupBy("_group").agg(
        F.sum("n_documents").alias("_documents"), F.sum(F.col("n_documents") * F.col("n_tokens")).alias("_tokens")
    )
    # One row per 1,024 lengths: the sums over longer groups come first, then those inside a group.
    longer = Window.orderBy(F.desc("_group")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    groups = groups.select(
        "_group",
        *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_longer") for c in ("_documents", "_tokens")),
        *(F.sum(c).over(every).alias(f"{c}_all") for c in ("_documents", "_tokens")),
    )
    inside = Window.partitionBy("_group").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    documents_from = F.col("_documents_longer") + F.sum("n_documents").over(inside)
    tokens_from = F.col("_tokens_longer") + F.sum(F.col("n_documents") * F.col("n_tokens")).over(inside)
    return (
        rows.join(groups, "_group")
        .withColumn("documents_from", documents_from)
        .withColumn("tokens_from", tokens_from)
        .select(
            "n_tokens",
            "n_documents",
            "documents_from",
            "tokens_from",
            (1 - (F.col("documents_from") - F.col("n_documents")) / F.col("_documents_all")).alias("share_within"),
            (
                F.col("_tokens_all")
                - F.col("tokens_from")
                + F.col("n_tokens") * F.col("documents_from")
            ).alias("tokens_if_cut"),
        )
    )


def token_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length histogram of all documents with the totals for every context limit."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return context_limits(stored(length_histogram(read_table(spark, tables_dir, "documents"), ranks)))
