"""Helpers that the corpus operators share: stored steps, columns, texts and word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.session import ensure_checkpoint_dir

#: Words kept in a worker's hash cache before it starts anew (about 50 MB), and the longest ones kept (in bytes).
CACHED_WORDS, CACHED_LENGTH = 250_000, 64


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder as Parquet and read it back.

    Later steps then read a table that survives lost executors, and only the
    columns they need.  Each call takes a new folder.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """The UTF-8 bytes of each text in a batch; a null text counts as empty."""
    for value in batch.column(name).cast(pa.binary()):
        yield value.as_py() or b""


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash, computed once for each word a worker meets."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Odd multiplier of the hash over a run of words (arithmetic is modulo 2**64).
STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive items; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(STEP) + hashes[i : i + count]
    return mix(total)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def code_point_order(column: str) -> F.Column:
    """Sort key of a string column by code point, whatever the column's collation."""
    return F.col(column).cast("binary")
