"""A large table kept by calendar month, of which an update writes only the months that changed.

Each month's rows lie in a folder of their own, and a small manifest lists the folders that
make up the table.  An update compares every month of the new rows with the stored one by
its number of rows and a checksum over all columns, writes the months that differ, and then
replaces the manifest as a whole.  An update that stops part-way therefore changes nothing,
and a result that is still being read keeps its files.

Nothing is removed: :func:`unused_folders` lists what the newest manifest no longer names,
for whoever keeps the store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafertrace.functions.columns import month_text
from wafertrace.sources.versions import child_folders, read_table, replace_table

MONTH = "stored_month"
NO_TIME = "none"


def _month(time_col: str) -> F.Column:
    return F.coalesce(month_text(time_col), F.lit(NO_TIME))


def month_checksums(df: DataFrame, time_col: str) -> dict[str, tuple[int, int]]:
    """Rows and checksum of each month.  Equal rows cancel each other out, so rows must differ."""
    names = ["`" + c.replace("`", "``") + "`" for c in df.columns]
    # A hash skips nulls; where they stand tells (null, 1) from (1, null).
    row = F.expr(f"xxhash64({', '.join(names)}, array({', '.join(f'{n} is null' for n in names)}))")
    found = df.select(_month(time_col).alias(MONTH), row.alias("row")).groupBy(MONTH).agg(F.count("row").alias("n"), F.bit_xor("row").alias("sum"))
    return {r[MONTH]: (r["n"], r["sum"]) for r in found.collect()}


def _manifest(spark: SparkSession, root: str) -> tuple[dict[str, str], T.StructType] | None:
    """Folder of each month, and the table's schema."""
    table = read_table(spark, f"{root}/manifest")
    if table is None:
        return None
    rows = table.collect()
    schema = next(r["schema"] for r in rows if r["month"] is None)
    return {r["month"]: r["folder"] for r in rows if r["month"] is not None}, T.StructType.fromJson(json.loads(schema))


def read_months(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as its newest manifest lists it, if there is one."""
    known = _manifest(spark, root)
    if known is None:
        return None
    folders, schema = known
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def replace_months(df: DataFrame, root: str, time_col: str, key: str) -> DataFrame:
    """Make ``df`` (rows unique by ``key``) the content of the table at ``root``; returns the stored table."""
    spark = df.sparkSession
    known = _manifest(spark, root)
    kept: dict[str, str] = {}
    changed = df.withColumn(MONTH, _month(time_col))
    if known and known[1].simpleString() == df.schema.simpleString():
        old, new = month_checksums(read_months(spark, root), time_col), month_checksums(df, time_col)
        kept = {m: folder for m, folder in known[0].items() if m in new and new[m] == old.get(m)}
        changed = changed.where(~F.col(MONTH).isin(*kept))
    written = f"{root}/months/{uuid.uuid4().hex}"
    # Neighbouring rows go to one task, so a task writes files for one or two months.
    changed.repartitionByRange(MONTH, key).write.partitionBy(MONTH).parquet(written)
    folders = kept | {name.split("=", 1)[1]: f"{written}/{name}" for name in child_folders(spark, written)}
    rows = [(m, folder, None) for m, folder in sorted(folders.items())] + [(None, None, df.schema.json())]
    replace_table(spark.createDataFrame(rows, "month string, folder string, schema string").coalesce(1), f"{root}/manifest")
    return read_months(spark, root)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Month folders that the newest manifest does not name; a result that is still in use may read them."""
    known = _manifest(spark, root)
    named = set(known[0].values()) if known else set()
    writes = [f"{root}/months/{w}" for w in child_folders(spark, f"{root}/months")]
    return sorted(f for w in writes for f in (f"{w}/{name}" for name in child_folders(spark, w)) if f not in named)
