"""Sensor selection and the narrow readings table.

Selection keeps sensors whose missing share is below a cut-off and whose
variance is finite and positive, then ranks them by variance.  Only the chosen
sensor names (at most ``n_sensors`` rows) return to the driver, to build the
projection that every later stage works on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import nan_to_null, passed_flag
from wafertrace.operators.profile import sensor_stats
from wafertrace.sources.runs import LABEL, RUN_ID, RUN_TIME, distinct_runs

# The job's selection parameters: 12 sensors, missing share strictly below 2%.
DEFAULT_SENSOR_COUNT = 12
DEFAULT_MAX_MISSING = 0.02


@dataclass(frozen=True)
class ChosenSensor:
    rank: int
    sensor_id: str
    source_column: str


def sensor_id(rank: int) -> str:
    return f"sensor_{rank:02d}"


def select_sensors(
    runs: DataFrame,
    n_sensors: int = DEFAULT_SENSOR_COUNT,
    max_missing: float = DEFAULT_MAX_MISSING,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Rank the qualifying sensors by variance, ties by sensor number; keep ``n_sensors``.

    A sensor qualifies with missing_ratio < max_missing and a finite variance > 0,
    so constant, empty and infinite-valued columns never qualify.  The missing
    share is a cut-off only.  Columns: rank, sensor_id, source_column,
    missing_ratio, variance.
    """
    stats = stats if stats is not None else sensor_stats(runs)
    var = F.col("variance")
    qualifying = stats.where(
        (F.col("missing_ratio") < F.lit(max_missing))
        & var.isNotNull()
        & ~F.isnan(var)
        & (var < F.lit(float("inf")))
        & (var > 0)
    )
    # Variances are compared at 12 significant digits: a sum's last bits depend on
    # the order partial results are merged in, and identical columns must tie so
    # that the sensor number decides.
    exponent = F.floor(F.log10(var))
    mantissa = F.round(var / F.pow(F.lit(10.0), exponent), 11)
    keyed = qualifying.withColumn("_ve", exponent).withColumn("_vm", mantissa)
    order = [F.desc("_ve"), F.desc("_vm"), F.asc("position")]
    top = keyed.orderBy(*order).limit(n_sensors)
    # A window over at most n_sensors rows: numbering the already-limited top list.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(
        rank.cast("int").alias("rank"),
        F.format_string("sensor_%02d", rank).alias("sensor_id"),
        F.col("sensor").alias("source_column"),
        "missing_ratio",
        "variance",
    )


def materialize_selection(selected: DataFrame) -> tuple[DataFrame, list[ChosenSensor]]:
    """Run the selection once: its (at most ``n_sensors``) rows as a local table.

    Later stages that list the chosen sensors (the sensor dimension, the
    projection) then never re-run the profile of every sensor column.
    """
    rows = selected.orderBy("rank").collect()
    local = selected.sparkSession.createDataFrame(rows, schema=selected.schema)
    chosen = [ChosenSensor(int(r["rank"]), r["sensor_id"], r["source_column"]) for r in rows]
    return local, chosen


def project_readings(
    runs: DataFrame,
    chosen: Sequence[ChosenSensor],
    key: Sequence[str] = (RUN_ID,),
    time_col: str = RUN_TIME,
    label_col: str = LABEL,
    dedupe: bool = True,
) -> DataFrame:
    """Keep the key, the time (as ``timestamp``), the chosen sensors renamed by rank
    (NaN turned into null, nothing filled) and the raw label (as ``label``)."""
    needed = [*key, time_col, *[c.source_column for c in chosen], label_col]
    base = distinct_runs(runs, needed, key=key) if dedupe else runs.select(*dict.fromkeys(needed))
    return base.select(
        *key,
        F.col(time_col).alias("timestamp"),
        *[nan_to_null(F.col(c.source_column).cast("double")).alias(c.sensor_id) for c in chosen],
        F.col(label_col).cast("int").alias("label"),
    )


def encode_outcome(df: DataFrame, label_col: str = "label", keep_label: bool = False) -> DataFrame:
    """Add ``passed``: 1 when the label is the pass code (-1), else 0, null included."""
    out = df.withColumn("passed", passed_flag(label_col))
    return out if keep_label else out.drop(label_col)


def outcome_counts(df: DataFrame, passed_col: str = "passed") -> DataFrame:
    """One row: runs, failures (passed = 0) and passes (passed = 1)."""
    p = F.col(passed_col)
    return df.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(p == 0).alias("failures"),
        F.count_if(p == 1).alias("passes"),
    )


def selection_rule_text(n_sensors: int, max_missing: float, total_sensors: int | None = None) -> str:
    """The rule that chose the sensors, with its parameters."""
    of = f" of {total_sensors}" if total_sensors else ""
    return f"the {n_sensors} sensors{of} that vary most, if under {max_missing:.0%} of their readings are missing"


# Text stored with every sensor: the raw sensors carry numbers, not names.
ANONYMOUS_NOTE = "anonymous: what this sensor measures is not recorded, only its column"


def dim_sensor(
    selected: DataFrame,
    n_sensors: int = DEFAULT_SENSOR_COUNT,
    max_missing: float = DEFAULT_MAX_MISSING,
    total_sensors: int | None = None,
) -> DataFrame:
    """The sensor dimension: one row per chosen sensor, listed by sensor id."""
    return selected.select(
        "sensor_id",
        "source_column",
        F.lit(selection_rule_text(n_sensors, max_missing, total_sensors)).alias("selection_rule"),
        F.lit(ANONYMOUS_NOTE).alias("note"),
    ).orderBy("sensor_id")
