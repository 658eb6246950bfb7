"""Whole-table replacement by versions.

A table that is replaced as a whole lives in numbered folders under one root.  A write
goes to a new folder, and readers take the newest folder whose last part was committed,
so a write that stops part-way changes nothing and a result that is still being read
keeps its files.  Old versions stay until the operator of the store removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, where = _file_system(spark, path)
    return bool(fs.exists(where))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return bool(fs.exists(where)) and bool(fs.getFileStatus(where).isDirectory())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order."""
    fs, where = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(where) if s.isDirectory()) if fs.exists(where) else []


def _versions(spark: SparkSession, root: str) -> list[str]:
    fs, where = _file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
    return sorted(n for n in names if n.startswith("v"))


def new_version(spark: SparkSession, root: str) -> str:
    """Folder for the next version; it counts once its last part is written."""
    known = _versions(spark, root)
    number = int(known[-1][1:9]) + 1 if known else 1
    return f"{root.rstrip('/')}/v{number:08d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str, last_part: str = "") -> str | None:
    """The newest version whose ``last_part`` (the table written last) was committed."""
    for name in reversed(_versions(spark, root)):
        folder = f"{root.rstrip('/')}/{name}"
        part = f"{folder}/{last_part}" if last_part else folder
        if path_exists(spark, f"{part}/_SUCCESS"):
            return folder
    return None


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``root`` and read it back."""
    folder = new_version(df.sparkSession, root)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of the table at ``root``, if there is one."""
    folder = current_version(spark, root)
    return None if folder is None else spark.read.parquet(folder)
