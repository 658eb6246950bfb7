"""Bring the stored tables up to date with runs that arrived in export files.

An exported run may be older than runs that are stored already, and then it changes their
filled readings and rolling features.  Readings are therefore filled anew over the narrow,
unfilled readings of all runs; the chosen sensors stay those of the stored sensor table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafertrace.functions.columns import is_infinite
from wafertrace.operators import sequence as S
from wafertrace.operators.selection import ChosenSensor
from wafertrace.plans import etl as E
from wafertrace.sources import tables as T
from wafertrace.sources.runs import RUN_ID

#: What identifies an exported run.
LINE = ("file_name", "line_no")
#: Key of all runs together.  It has no nulls: they would come first in Spark's order, and
#: exported runs follow the others of the same time.
EXPORTED = "exported"
KEY = (EXPORTED, RUN_ID, *LINE)


def readings_with_exports(runs: DataFrame, exported: DataFrame | None, chosen: Sequence[ChosenSensor]) -> DataFrame:
    """Unfilled readings of the distinct ``runs`` and of every exported run, identified by ``KEY``.

    A sensor that the exports lack is missing there, and so are infinite exported readings.
    """
    history = E.readings_of(runs, chosen).withColumns({EXPORTED: F.lit(False), "file_name": F.lit(""), "line_no": F.lit(0)})
    if exported is None:
        return history
    lacking = {c.source_column: F.lit(None).cast("double") for c in chosen if c.source_column not in exported.columns}
    source = E.RunSource(key=LINE, dedupe=False)
    new = E.readings_of(exported.withColumns(lacking) if lacking else exported, chosen, source)
    finite = {c.sensor_id: F.when(~is_infinite(c.sensor_id), F.col(c.sensor_id)) for c in chosen}
    new = new.withColumns(finite | {EXPORTED: F.lit(True), RUN_ID: F.lit(0).cast(runs.schema[RUN_ID].dataType)})
    return history.unionByName(new)


def refresh_tables(runs: DataFrame, exported: DataFrame | None, root: str, params: E.JobParams = E.JobParams()) -> T.StoredTables:
    """Store the tables at ``root`` anew over ``runs`` and ``exported`` together, and read them back.

    The fact table gets one row per distinct run (with null ``file_name`` and ``line_no``) and
    one per exported run (with null ``run_id``).  The quality log covers all of them, before
    filling.  Repeating the call changes nothing.
    """
    spark = runs.sparkSession
    dim = T.read_tables(spark, root, register=False).dim
    rows = dim.orderBy("sensor_id").collect()
    chosen = [ChosenSensor(i, r["sensor_id"], r["source_column"]) for i, r in enumerate(rows, 1)]
    buckets = params.num_buckets
    if buckets is None:
        total = runs.count() + (exported.count() if exported is not None else 0)
        buckets = S.bucket_count(total, params.rows_per_bucket, spark.sparkContext.defaultParallelism)
    bucketed = S.time_buckets(readings_with_exports(runs, exported, chosen), "timestamp", KEY, num_buckets=buckets)
    prep = E.PreparedRuns(chosen, dim, bucketed, KEY)
    new = F.col(EXPORTED)
    own = [F.when(~new, F.col(RUN_ID)).alias(RUN_ID), *[F.when(new, F.col(c)).alias(c) for c in LINE]]
    fact = E.fact_rows(prep, params)
    fact = fact.select(*own, *[c for c in fact.columns if c not in KEY])
    order = ("timestamp", *[F.col(c).asc_nulls_last() for c in (RUN_ID, *LINE)])
    T.write_tables(fact, dim, E.quality_frames(prep, params).log, root, order)
    return T.read_tables(spark, root)
