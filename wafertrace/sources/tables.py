"""Stored tables: the fact, sensor and quality tables as Parquet datasets.

The fact table is written partitioned by calendar month and sorted by time
inside each file.  A time-range read filters on both ``month`` (folder pruning)
and ``timestamp`` (row-group pruning on Parquet min/max statistics), so data
outside the range is skipped rather than scanned.

Each write stores all three tables as a new version (:mod:`wafertrace.sources.versions`)
with the fact table last.  Readers switch to it once that is committed, so a job stopped
part-way leaves the older three tables in place, and a result still in use stays readable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.functions.columns import month_text
from wafertrace.sources.versions import current_version, new_version

FACT = "fact_process_readings"
DIM = "dim_sensor"
LOG = "data_quality_log"
TABLE_NAMES = (FACT, DIM, LOG)
PARTITION_COL = "month"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_fact(fact: DataFrame, root: str, order: tuple[str | Column, ...] = ("timestamp",)) -> None:
    """Write the fact table partitioned by month, each file sorted by time.

    The rows arrive partitioned by contiguous time ranges, so each task writes
    to only one or two month folders and no extra shuffle is needed.
    """
    (
        fact.withColumn(PARTITION_COL, month_text("timestamp"))
        .sortWithinPartitions(PARTITION_COL, *order)
        .write.partitionBy(PARTITION_COL)
        .parquet(table_path(root, FACT))
    )


def write_small(df: DataFrame, root: str, name: str) -> None:
    """Write a table of bounded size (one row per chosen sensor or finding) as one file."""
    df.coalesce(1).write.parquet(table_path(root, name))


def write_tables(fact: DataFrame, dim: DataFrame, log: DataFrame, root: str, order: tuple[str | Column, ...] = ("timestamp",)) -> None:
    """Store the three tables under ``root`` as its new version."""
    folder = new_version(fact.sparkSession, root)
    write_small(dim, folder, DIM)
    write_small(log, folder, LOG)
    write_fact(fact, folder, order)


def stored_version(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete version of the three tables."""
    folder = current_version(spark, root, last_part=FACT)
    if folder is None:
        raise FileNotFoundError(f"no complete tables are stored under {root}")
    return folder


@dataclass
class StoredTables:
    fact: DataFrame
    dim: DataFrame
    log: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {FACT: self.fact, DIM: self.dim, LOG: self.log}


def read_tables(spark: SparkSession, root: str, register: bool = True) -> StoredTables:
    """Read the stored tables back and (by default) register them as SQL views."""
    folder = stored_version(spark, root)
    fact = spark.read.parquet(table_path(folder, FACT)).drop(PARTITION_COL)
    dim = spark.read.parquet(table_path(folder, DIM))
    log = spark.read.parquet(table_path(folder, LOG))
    tables = StoredTables(fact, dim, log)
    if register:
        for name, df in tables.as_dict().items():
            df.createOrReplaceTempView(name)
    return tables


def _month(ts: dt.datetime) -> str:
    return f"{ts.year:04d}-{ts.month:02d}"


def time_range_scan(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fact rows with start <= timestamp < end, reading only the months involved.

    The month bounds prune partition folders; the timestamp bounds are pushed to
    the Parquet reader, which skips row groups by their min/max statistics.
    """
    fact = spark.read.parquet(table_path(stored_version(spark, root), FACT))
    start_lit = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    end_lit = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    last_month = _month(end - dt.timedelta(microseconds=1))
    return (
        fact.where((F.col(PARTITION_COL) >= _month(start)) & (F.col(PARTITION_COL) <= last_month))
        .where((F.col("timestamp") >= start_lit) & (F.col("timestamp") < end_lit))
        .drop(PARTITION_COL)
    )


def stored_table_counts(tables: StoredTables) -> DataFrame:
    """Row count of each stored table, read through SQL over the registered views."""
    spark = tables.fact.sparkSession
    return spark.sql(
        f"SELECT '{FACT}' AS table_name, COUNT(*) AS row_count FROM {FACT} "
        f"UNION ALL SELECT '{DIM}', COUNT(*) FROM {DIM} "
        f"UNION ALL SELECT '{LOG}', COUNT(*) FROM {LOG}"
    )
