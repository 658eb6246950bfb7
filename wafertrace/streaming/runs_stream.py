"""Structured Streaming jobs over arriving runs, relabels and export lines.

Sources are file streams over a folder of Parquet files; each new file is read
once, and the streaming checkpoint records which files and state a restart
resumes from.  Late rows are never dropped: the aggregations keep their state
without a watermark, and repeated deliveries of a run are removed by streaming
de-duplication on the run id, whose state holds one entry per run seen.
Results go to ``foreachBatch`` sinks that write per batch id, so a batch
replayed after a restart overwrites its own output instead of adding to it.

A stream's checkpoint lies beside its stored result, so that a new session resumes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafertrace.functions.columns import is_missing, month_text, passed_flag, rounded_pct
from wafertrace.operators import relabel as R
from wafertrace.operators.quality import DEFAULT_GAP_THRESHOLD_US, time_slots
from wafertrace.sources.versions import is_folder, replace_table


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table as a stream: a single file, or a folder that part files arrive in."""
    if is_folder(spark, path):
        return file_stream(spark, path, schema)
    folder, _, name = path.rpartition("/")
    return file_stream(spark, folder, schema, name)


def run_until_caught_up(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replace_with(path: str) -> Callable[[DataFrame, int], None]:
    """Sink for complete-mode results: each batch becomes the newest version of the result."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, path)

    return sink


def _distinct_runs(stream: DataFrame, cols: list[str]) -> DataFrame:
    return stream.select("run_id", *[c for c in cols if c != "run_id"]).dropDuplicates(["run_id"])


def monthly_counts(stream: DataFrame) -> DataFrame:
    """Streaming runs and failures per month, each run id counted once."""
    runs = _distinct_runs(stream, ["run_time", "pass_fail"])
    return runs.groupBy(month_text("run_time").alias("month")).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(passed_flag("pass_fail") == 0).alias("real_failures"),
    )


def monthly_rate(stored: DataFrame) -> DataFrame:
    return stored.select(
        "month", "total_runs", "real_failures", rounded_pct("real_failures", "total_runs").alias("failure_rate_pct")
    ).orderBy("month")


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming runs and failures per clock hour of run time, each run once."""
    runs = _distinct_runs(stream, ["run_time", "pass_fail"])
    return runs.groupBy(F.window(F.col("run_time"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(passed_flag("pass_fail") == 0).alias("failures")
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "runs", "failures")


def missing_counts(stream: DataFrame, sensors: list[str]) -> DataFrame:
    """Streaming per-sensor runs and missing readings (null or NaN), each run once.

    Each run is packed to one letter per sensor first, so its readings are not shuffled.
    """
    flags = F.concat(*[F.when(is_missing(s), F.lit("1")).otherwise(F.lit("0")) for s in sensors])
    runs = _distinct_runs(stream.select("run_id", flags.alias("flags")), ["flags"])
    names = F.array(*[F.lit(s) for s in sensors])
    return runs.select(F.posexplode(F.split("flags", "")).alias("_idx", "flag")).groupBy("_idx").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("flag") == "1").alias("missing")
    ).select(F.element_at(names, F.col("_idx") + 1).alias("sensor"), "runs", "missing")


def slot_bounds(stream: DataFrame, threshold_us: int = DEFAULT_GAP_THRESHOLD_US) -> DataFrame:
    """Streaming first and last time per slot of threshold width.

    Repeated rows do not change a minimum or maximum, so no de-duplication is
    needed; the state holds one row per slot, which grows with the time span.
    """
    return time_slots(stream.select("run_time"), "run_time", threshold_us)


def gaps_from_slots(slots: DataFrame, threshold_us: int = DEFAULT_GAP_THRESHOLD_US) -> DataFrame:
    """Gaps longer than the threshold between consecutive distinct times."""
    from pyspark.sql import Window

    from wafertrace.functions.columns import from_micros

    prev = F.lag("t_max").over(Window.orderBy("slot"))
    return (
        slots.select(prev.alias("_s"), F.col("t_min").alias("_e"))
        .where((F.col("_e") - F.col("_s")) > F.lit(threshold_us))
        .select(
            from_micros("_s").alias("gap_start"), from_micros("_e").alias("gap_end"),
            (F.col("_e") - F.col("_s")).cast("long").alias("gap_us"),
        )
        .orderBy("gap_start")
    )


def relabel_updates(stream: DataFrame) -> DataFrame:
    """Streaming relabels with a verdict, each distinct row once."""
    return stream.select(*R.RELABEL_COLUMNS).where(F.col("pass_fail").isNotNull()).dropDuplicates()
