"""Session-level helpers: lineage cuts and the knobs the jobs read from the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for reliable checkpoints, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of any executor, and it freezes values
    that must not change between two reads of the same data (such as the range
    bucket a row was given).  The folder comes from the session
    (``spark.checkpoint.dir``); jobs never pick a machine-local one themselves.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back.

    Like :func:`cut_lineage`, but later steps read only the columns they need.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only when the session has none.

    The fallback lies inside the session's warehouse folder, which a cluster
    keeps on shared storage, never in a machine-local temporary folder.
    """
    found = checkpoint_dir(spark)
    if found is not None:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(found)
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    fallback = f"{warehouse.rstrip('/')}/_wafertrace_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback
