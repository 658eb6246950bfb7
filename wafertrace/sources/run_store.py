"""Stored runs that late outcome corrections are merged into.

The store keeps three Parquet tables under one root:

* ``runs``: one row per run with its latest verdict, by month (:mod:`wafertrace.sources.monthly`):
  an update writes only the months in which a run changed;
* ``relabel_log``: every relabel row received, appended in batches, one folder
  per batch (``batch=<id>``);
* ``orphans``: relabels whose run is not in the runs table.

An update takes the runs from their source as they are now and merges the whole log in
by run id (latest verdict wins, failing first on a tie, see
:mod:`wafertrace.operators.relabel`).  The result depends only on the source and the set
of distinct relabel rows, so a batch that is written again after a restart, applied
twice, or applied out of order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wafertrace.operators import relabel as R
from wafertrace.sources.monthly import read_months, replace_months
from wafertrace.sources.runs import RUN_ID, RUN_TIME, distinct_runs
from wafertrace.sources.versions import path_exists, read_table, replace_table

RELABEL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("pass_fail", T.IntegerType()),
        T.StructField("relabeled_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def log_path(self) -> str:
        return f"{self.root}/relabel_log"

    @property
    def orphans_path(self) -> str:
        return f"{self.root}/orphans"

    def append_relabels(self, relabels: DataFrame, batch_id: str) -> None:
        """Store one batch of relabels; writing the same batch id again replaces it."""
        cols = [c.name for c in RELABEL_SCHEMA.fields]
        relabels.select(*cols).write.mode("overwrite").parquet(f"{self.log_path}/batch={batch_id}")

    def relabel_log(self) -> DataFrame:
        if path_exists(self.spark, self.log_path):
            return self.spark.read.parquet(self.log_path).drop("batch")
        return self.spark.createDataFrame([], RELABEL_SCHEMA)

    def update(self, runs: DataFrame) -> DataFrame:
        """Store ``runs`` with the latest verdicts applied; other columns stay unchanged."""
        log = self.relabel_log()
        replace_table(R.orphan_relabels(log, runs), self.orphans_path)
        return replace_months(R.apply_verdicts(distinct_runs(runs), R.latest_verdicts(log)), self.runs_path, RUN_TIME, RUN_ID)

    def current(self) -> DataFrame | None:
        """The stored runs with their latest verdicts."""
        return read_months(self.spark, self.runs_path)

    def orphans(self) -> DataFrame | None:
        """Relabels (with a verdict, distinct) whose run is not stored."""
        return read_table(self.spark, self.orphans_path)
