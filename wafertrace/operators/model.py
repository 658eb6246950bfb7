"""Failure classifiers on the stored features, with Spark ML.

The label is ``1 - passed`` (a run with a missing raw label counts as failed).
The usual model is a standardised logistic regression with class weights that
balance the rare failures, trained only on runs before a cut-off time and used
to score the runs from the cut-off on; a random forest can take its place.  Training aggregates gradients across
partitions (``treeAggregate``), so no task holds the training set; only the
coefficients (one per feature) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import month_text
from wafertrace.operators import sequence as S


@dataclass
class FailureModel:
    model: PipelineModel
    features: list[str]

    def coefficients(self) -> list[float]:
        return list(self.model.stages[-1].coefficients.toArray())


def feature_columns(fact: DataFrame) -> list[str]:
    """Filled sensors and rolling features of the fact table."""
    return [c for c in fact.columns if c.startswith("sensor_")]


def _prepared(fact: DataFrame, features: Sequence[str]) -> DataFrame:
    # The first run has no previous run, so its change is missing: use 0.
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    return fact.select("*", (F.lit(1) - F.col("passed")).cast("double").alias("label"), *[c.alias(f"_f_{i}") for i, c in enumerate(cols)])


#: Kinds of models to choose from.
LOGISTIC, FOREST = "logistic_regression", "random_forest"


def _classifier(kind: str, reg_param: float) -> LogisticRegression | RandomForestClassifier:
    columns = {"featuresCol": "features", "labelCol": "label", "weightCol": "weight"}
    if kind == FOREST:
        # Shallow trees with a fixed seed: failures are rare, so deep leaves would hold few of them.
        return RandomForestClassifier(**columns, numTrees=40, maxDepth=5, minInstancesPerNode=5, seed=1)
    # Each optimiser iteration is one distributed pass; standardised features converge well within 50.
    return LogisticRegression(**columns, regParam=reg_param, maxIter=50, tol=1e-6)


def train_failure_model(
    fact: DataFrame, train_before: dt.datetime | None, features: Sequence[str] | None = None, reg_param: float = 0.01, kind: str = LOGISTIC
) -> FailureModel:
    """Train on the runs before ``train_before`` (None: on all)."""
    features = list(features) if features is not None else feature_columns(fact)
    train = _prepared(fact, features)
    if train_before is not None:
        train = train.where(F.col("timestamp") < F.lit(train_before.isoformat(sep=" ")).cast("timestamp_ntz"))
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(counts["n"] or 0), float(counts["pos"] or 0.0)
    # Class weights: each class carries half of the total weight.
    w_pos = n / (2.0 * pos) if pos > 0 else 1.0
    w_neg = n / (2.0 * (n - pos)) if n - pos > 0 else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    inputs = [f"_f_{i}" for i in range(len(features))]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            _classifier(kind, reg_param),
        ]
    )
    return FailureModel(pipeline.fit(train), features)


def score_runs(
    model: FailureModel, fact: DataFrame, score_from: dt.datetime | None, key: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Failure probability of every run at or after ``score_from`` (None: of all)."""
    data = _prepared(fact, model.features)
    if score_from is not None:
        data = data.where(F.col("timestamp") >= F.lit(score_from.isoformat(sep=" ")).cast("timestamp_ntz"))
    scored = model.model.transform(data)
    return scored.select(*key, "timestamp", vector_to_array("probability")[1].alias("fail_probability"))


def area_under_roc(scored: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label", key: str = "run_id") -> DataFrame:
    """Runs, failures (label 1) and the exact area under the ROC curve for each group.

    The area is the share of pairs of a failure and a pass in which the failure scores higher;
    equal scores count half.  Rows are ranked over many tasks, and equal scores share their mean
    rank.  Null without both outcomes.
    """
    order = [*groups, score, key]
    ranked = S.with_position(S.range_buckets(scored, order), order, "_place")
    ties = ranked.groupBy(*groups, score).agg(F.avg("_place").alias("_rank"), F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_bad"))
    n, bad = F.sum("_n"), F.sum("_bad")
    # Failures' ranks from 1, less the least sum they can have.
    above = F.sum(F.col("_bad") * (F.col("_rank") + 1)) - bad * F.min("_first") - bad * (bad + 1) / 2
    return ties.groupBy(*groups).agg(n.alias("runs"), bad.cast("long").alias("failures"), F.try_divide(above, bad * (n - bad)).alias("auc"))


def compare_models(fact: DataFrame, months: Sequence[dt.datetime], kinds: Sequence[str] = (LOGISTIC, FOREST)) -> DataFrame:
    """Each kind of model on each month with runs: trained on the runs before it, judged by the area under the ROC curve.

    A month without both outcomes before it cannot be learned for: all its runs score the same.
    """
    fact = fact.withColumn("month", month_text("timestamp")).withColumn("label", (F.lit(1) - F.col("passed")).cast("double"))
    parts = []
    for start in months:
        rows = fact.where(F.col("month") == start.strftime("%Y-%m"))
        before = fact.where(F.col("timestamp") < F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
        known = before.agg(F.min("passed"), F.max("passed")).first()
        for kind in kinds:
            scored = rows.select("run_id", "month", "label", F.lit(0.5).alias("score"))
            if tuple(known) == (0, 1):
                model = train_failure_model(fact.drop("label"), start, kind=kind)
                scored = score_runs(model, rows.drop("label"), None, ("run_id", "month", "passed")).select(
                    "run_id", "month", (F.lit(1) - F.col("passed")).cast("double").alias("label"), F.col("fail_probability").alias("score")
                )
            parts.append(scored.withColumn("model", F.lit(kind)))
    areas = area_under_roc(functools.reduce(DataFrame.unionByName, parts), ["model", "month"])
    # At most one row for each model and month.
    rows = areas.withColumn("mean_auc", F.avg("auc").over(Window.partitionBy("model")))
    best = F.max("mean_auc").over(Window.partitionBy(F.lit(0)))
    return rows.select(
        "model", "month", "runs", "failures", "auc", "mean_auc", F.coalesce(F.col("mean_auc") == best, F.lit(False)).alias("is_best")
    )


def feature_importance(model: FailureModel) -> list[tuple[str, float]]:
    """Features ranked by the size of their standardised coefficient."""
    pairs = list(zip(model.features, model.coefficients()))
    return sorted(pairs, key=lambda p: (-abs(p[1]), p[0]))
