"""Late outcome corrections (relabels) applied to runs.

A relabel row is (run_id, pass_fail, relabeled_at, source, note).  Rows without
a verdict are ignored and repeated rows count once.  A run's applied relabel is
its latest one; when several share the latest instant with different verdicts,
the failing verdict wins.  Because "latest, failing first" is the maximum of
(relabeled_at, pass_fail), applying the same relabels again, or in another
order, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import FAIL_CODE, PASS_CODE

RELABEL_COLUMNS = ("run_id", "pass_fail", "relabeled_at", "source", "note")


def clean_relabels(relabels: DataFrame) -> DataFrame:
    """Relabels that carry a verdict, each distinct row once."""
    return relabels.select(*RELABEL_COLUMNS).where(F.col("pass_fail").isNotNull()).dropDuplicates()


def latest_verdicts(relabels: DataFrame) -> DataFrame:
    """Per run: applied verdict and time, and the number of distinct relabel rows.

    Partial aggregation collapses a run's relabels map-side, so a run with very
    many corrections does not load one task.
    """
    latest = F.max(F.struct(F.col("relabeled_at").alias("at"), F.col("pass_fail").alias("verdict")))
    return (
        clean_relabels(relabels)
        .groupBy("run_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("relabel_count"))
        .select(
            "run_id",
            F.col("_latest.verdict").cast("int").alias("applied_pass_fail"),
            F.col("_latest.at").alias("relabeled_at"),
            F.col("relabel_count").cast("long"),
        )
    )


def apply_verdicts(runs: DataFrame, verdicts: DataFrame, label_col: str = "pass_fail") -> DataFrame:
    """Runs with their label replaced by the applied verdict where there is one.

    Adds ``relabeled_at`` and ``relabel_count`` (0 without relabels); keeps every
    other column as it is.  Verdicts of unknown runs are dropped by the join.
    """
    joined = runs.join(verdicts, "run_id", "left")
    others = [c for c in runs.columns if c != label_col]
    return joined.select(
        *others,
        F.coalesce(F.col("applied_pass_fail"), F.col(label_col)).cast("int").alias(label_col),
        F.col("relabeled_at"),
        F.coalesce(F.col("relabel_count"), F.lit(0)).cast("long").alias("relabel_count"),
    )


def orphan_relabels(relabels: DataFrame, runs: DataFrame) -> DataFrame:
    """Relabel rows whose run is not in the runs table."""
    known = runs.select("run_id").distinct()
    return clean_relabels(relabels).join(known, "run_id", "left_anti")


def relabel_conflicts(relabels: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose latest relabel instant carries both verdicts.

    Columns: run_id, relabeled_at, fail_votes, pass_votes (distinct rows at that
    instant), known (the run exists in the runs table).
    """
    clean = clean_relabels(relabels)
    latest = clean.groupBy("run_id").agg(F.max("relabeled_at").alias("relabeled_at"))
    at_latest = clean.join(latest, ["run_id", "relabeled_at"])
    votes = at_latest.groupBy("run_id", "relabeled_at").agg(
        F.count_if(F.col("pass_fail") == FAIL_CODE).alias("fail_votes"),
        F.count_if(F.col("pass_fail") == PASS_CODE).alias("pass_votes"),
    )
    conflicts = votes.where((F.col("fail_votes") > 0) & (F.col("pass_votes") > 0))
    known = runs.select("run_id").distinct().withColumn("known", F.lit(True))
    return conflicts.join(known, "run_id", "left").select(
        "run_id", "relabeled_at", F.col("fail_votes").cast("long"), F.col("pass_votes").cast("long"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def outcome_history(relabels: DataFrame, runs: DataFrame) -> DataFrame:
    """Every outcome a run has had and when it held: run_id, period (from 1), pass_fail, valid_from, valid_to.

    A run starts with its own label, possibly null.  Each later instant with verdicts sets the
    outcome, failing first; one that repeats the outcome starts no new period.  Relabels of
    unknown runs are ignored.  The last period has no end.
    """
    first = runs.select("run_id", "pass_fail").dropDuplicates(["run_id"]).withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    later = relabels.where("pass_fail is not null").groupBy("run_id", F.col("relabeled_at").alias("valid_from")).agg(F.max("pass_fail").alias("pass_fail"))
    states = first.unionByName(later.join(first.select("run_id"), "run_id", "left_semi"))
    in_order = Window.partitionBy("run_id").orderBy(F.asc_nulls_first("valid_from"))
    repeats = F.col("valid_from").isNotNull() & F.col("pass_fail").eqNullSafe(F.lag("pass_fail").over(in_order))
    return states.withColumn("repeats", repeats).where("not repeats").select(
        "run_id",
        F.row_number().over(in_order).alias("period"),
        F.col("pass_fail").cast("int").alias("pass_fail"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )
