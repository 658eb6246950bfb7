"""A failure model kept with what it needs to score new runs: its sensors and their usual readings.

The model is stored as a new version beside a small table of its sensors, which is written
first.  Scoring only loads them: it neither trains nor looks at other runs, so a run's score
does not depend on what is scored with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.functions.columns import is_infinite, is_missing
from wafertrace.operators.model import FailureModel, score_runs
from wafertrace.sources.versions import current_version, new_version

SENSORS, MODEL = "sensors", "model"


@dataclass
class StoredModel:
    """A loaded model; ``sensors`` gives each feature's raw column and its mean over the history."""

    model: FailureModel
    sensors: dict[str, tuple[str, float]]

    def score(self, runs: DataFrame, key: Sequence[str], time_col: str = "run_time") -> DataFrame:
        """``key``, timestamp and fail_probability of every run; a missing or infinite reading counts as the mean."""
        readings = [self._reading(runs, column, usual).alias(name) for name, (column, usual) in self.sensors.items()]
        # The outcome of the runs is not read.
        rows = runs.select(*key, F.col(time_col).alias("timestamp"), *readings, F.lit(0).alias("passed"))
        return score_runs(self.model, rows, None, key)

    @staticmethod
    def _reading(runs: DataFrame, column: str, usual: float) -> Column:
        if column not in runs.columns:
            return F.lit(usual)
        value = F.col(column)
        return F.when(is_missing(value) | is_infinite(value), usual).otherwise(value)


def store_model(model: FailureModel, source_columns: Mapping[str, str], spark: SparkSession, root: str) -> None:
    """Keep ``model`` under ``root``; ``source_columns`` names the raw column of each of its features."""
    folder = new_version(spark, root)
    means = list(model.model.stages[1].mean) if model.features else []
    rows = [(i, name, source_columns[name], float(m)) for i, (name, m) in enumerate(zip(model.features, means, strict=True))]
    table = spark.createDataFrame(rows, "place int, feature string, source_column string, mean double")
    table.coalesce(1).write.parquet(f"{folder}/{SENSORS}")
    model.model.save(f"{folder}/{MODEL}")


def load_model(spark: SparkSession, root: str) -> StoredModel:
    """The newest complete model under ``root``."""
    folder = current_version(spark, root, last_part=f"{MODEL}/metadata")
    if folder is None:
        raise FileNotFoundError(f"no complete model is stored under {root}")
    rows = spark.read.parquet(f"{folder}/{SENSORS}").orderBy("place").collect()
    model = FailureModel(PipelineModel.load(f"{folder}/{MODEL}"), [r.feature for r in rows])
    return StoredModel(model, {r.feature: (r.source_column, r["mean"]) for r in rows})
