"""Incremental load of CSV export lines as export files arrive.

Export files arrive as Parquet files of text lines (file_name, line_no, line); a
file arrives whole.  Each micro-batch parses its lines with
:mod:`wafertrace.sources.exports` and writes three tables under the store root,
each in a folder named after the batch id and the stream's checkpoint:

* ``exported_runs``: the good lines as runs;
* ``quarantine``: the bad lines with their reason;
* ``ledger``: one row per export file loaded, with its good and bad line counts.

The ledger is written last and decides what is loaded: readers ignore the other tables'
batches without a ledger entry, which a stop part-way may leave.  Files in the ledger from
an earlier batch are skipped, so a rerun over the same files, with or without the old
checkpoint, loads nothing twice.  A replayed batch rewrites its own folders.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafertrace.sources import exports as X
from wafertrace.sources.versions import path_exists
from wafertrace.streaming.runs_stream import run_until_caught_up

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


class ExportStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """All batches of a table; files with other headers may add columns."""
        p = self.path(name)
        if not path_exists(self.spark, p):
            return None
        rows = self.spark.read.option("mergeSchema", "true").parquet(p)
        return rows.withColumn("batch", F.col("batch").cast("string"))

    def loaded_files(self, except_batch: str) -> DataFrame | None:
        """Files recorded by any batch other than ``except_batch`` (a replay of itself)."""
        ledger = self.read("ledger")
        if ledger is None:
            return None
        return ledger.where(F.col("batch") != F.lit(except_batch)).select("file_name").distinct()

    def write_batch(self, name: str, df: DataFrame, batch: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch}")

    def load_batch(self, lines: DataFrame, batch: str) -> None:
        """Parse one batch of arrived lines and store runs, quarantine and ledger.

        ``batch`` names the batch's folders; it is the same when the batch is
        replayed after a stop, so a replay replaces its own output.
        """
        done = self.loaded_files(batch)
        new = lines if done is None else lines.join(done, "file_name", "left_anti")
        # The batch is read four times; keep it cached for the batch's duration.
        new = new.persist()
        try:
            if new.isEmpty():
                return
            self.write_batch("exported_runs", X.ingest(new), batch)
            self.write_batch("quarantine", X.bad_lines(new), batch)
            self.write_batch("ledger", X.line_counts(new), batch)
        finally:
            new.unpersist()

    def loaded(self, name: str) -> DataFrame | None:
        """Rows of ``exported_runs`` or ``quarantine`` whose batch was loaded completely."""
        rows, ledger = self.read(name), self.read("ledger")
        if rows is None or ledger is None:
            return None
        return rows.join(ledger.select("batch").distinct(), "batch", "left_semi").drop("batch")

    def exported_runs(self) -> DataFrame | None:
        return self.loaded("exported_runs")

    def ledger(self) -> DataFrame:
        df = self.read("ledger")
        if df is None:
            schema = "file_name string, rows_loaded bigint, rows_quarantined bigint"
            return self.spark.createDataFrame([], schema)
        return df.select("file_name", "rows_loaded", "rows_quarantined")


def load_arrived_exports(stream: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Load every export file that has arrived on ``stream`` (of lines) and return the ledger."""
    store = ExportStore(stream.sparkSession, store_root)
    # Batch ids restart with a new checkpoint, so folders are named by both.
    tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]
    run_until_caught_up(stream, lambda df, bid: store.load_batch(df, f"{tag}-{bid}"), checkpoint, "append")
    return store.ledger()
