"""The wide runs table: one row per process run, 590 numbered sensor readings.

Column names follow the stored layout: ``run_id``, ``run_time`` (timestamp_ntz),
``s0`` ... ``s589`` (double) and ``pass_fail`` (-1 pass, 1 fail, possibly null).
A run may be delivered more than once; its copies are equal in every column, so
every operator that counts runs first keeps one row per ``run_id``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.functions.membership import mark_possible_members

RUN_ID = "run_id"
RUN_TIME = "run_time"
LABEL = "pass_fail"
NON_SENSOR = (RUN_ID, RUN_TIME, LABEL)

_NUMBERED = re.compile(r"^s?(\d+)$")

# Up to this many kept columns, runs are de-duplicated by a plain aggregation.
NARROW_COLUMNS = 32


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Lazy scan of a Parquet runs table; pruning and pushdown are left to Catalyst."""
    return spark.read.parquet(path)


def sensor_position(name: str, fallback: int) -> int:
    """0-based sensor number: the digits of a name such as ``s17``; else its column index."""
    m = _NUMBERED.match(name)
    return int(m.group(1)) if m else fallback


def sensor_columns(df: DataFrame, exclude: Sequence[str] = NON_SENSOR) -> list[str]:
    """Every column that is not an id, time or label, in sensor-number order."""
    names = [c for c in df.columns if c not in set(exclude)]
    return sorted(names, key=lambda c: (sensor_position(c, names.index(c)), c))


def distinct_runs(df: DataFrame, columns: Sequence[str] | None = None, key: Sequence[str] = (RUN_ID,)) -> DataFrame:
    """One row per run, keeping only ``columns`` (all when None).

    Projection happens before the de-duplication, so the shuffle by run id moves
    only the needed columns.  The aggregation runs map-side first, so a run
    delivered many times is collapsed before it is shuffled.
    """
    cols = list(dict.fromkeys([*key, *columns])) if columns is not None else list(df.columns)
    keys = list(key)
    narrow = len(cols) - len(keys) <= NARROW_COLUMNS
    if narrow:
        return df.select(*cols).dropDuplicates(keys)
    # Wide rows: runs whose id was surely delivered once stay where they are, and only the
    # others are collapsed by a shuffle.
    marked = mark_repeated(df.select(*cols), keys, "_again")
    once = marked.where(~F.col("_again")).select(*cols)
    return once.unionByName(marked.where("_again").select(*cols).dropDuplicates(keys))


def mark_repeated(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Add the boolean ``name``: false only for runs that were surely delivered once."""
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    return mark_possible_members(df, repeated, key, name)
