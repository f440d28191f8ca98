"""Regression forests: features, training, scoring, evaluation and splits."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import stage


def ml_assemble(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns into one vector column; rows with nulls get NaN and are masked at scoring."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def ml_train_forest(df: DataFrame, cols: Sequence[str], label: str, trees: int = 10, depth: int = 5,
                    seed: int = 42) -> PipelineModel:
    """Fit the assembler and a random-forest regressor as one pipeline (a single saved unit)."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="_label", numTrees=trees,
                                   maxDepth=depth, seed=seed)
    train = df.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[ml_assemble(cols), forest]).fit(train)


def ml_score(model: PipelineModel, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``prediction``; it is null when any feature is null."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(df)
    return scored.withColumn("prediction", F.when(complete, F.col("prediction"))).drop("features")


def ml_evaluate(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Row count, RMSE and R² of ``prediction`` against ``label`` in one aggregation pass.

    R² = 1 - SSE / SST with SST from the same pass (sum of y and y²).
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    agg = predictions.agg(F.count(F.lit(1)).alias("rows"), F.sum(e * e).alias("_sse"),
                          F.sum(y).alias("_sy"), F.sum(y * y).alias("_syy"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("rows")
    return agg.select("rows", F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"),
                      (F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def key_bucket(key: str, buckets: int) -> Column:
    """The first 8 hex digits of md5(key text), as an integer, modulo ``buckets``.

    It depends only on the key, so it is stable across runs and engines.
    """
    return F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("bigint") % buckets


def holdout_flag(key: str, test_percent: int = 20) -> Column:
    """True for test rows: those whose :func:`key_bucket` of 100 is below ``test_percent``."""
    return key_bucket(key, 100) < test_percent


def cross_validate_forests(df: DataFrame, cols: Sequence[str], label: str, key: str, settings: Sequence[tuple[int, int]],
                           folds: int = 5, seed: int = 42, parallel: int = 4) -> list[tuple[int, int, int, float]]:
    """``(trees, depth, rows, rmse)`` of each setting ``(trees, depth)``, measured on rows that its models never saw.

    A row's fold is its :func:`key_bucket`; a null key makes a fold of its own. The forest that
    predicts a fold is fitted on all other folds, and the error is the root mean square over all
    predicted rows. ``parallel`` forests are fitted at a time, so that small steps of one fill the
    cluster while another waits. Every forest scans the rows again, so they are written once with
    the columns it needs.
    """
    rows = stage(df.select(*cols, label, F.coalesce(key_bucket(key, folds), F.lit(folds)).alias("_fold")), "folds")
    filled = [r["_fold"] for r in rows.select("_fold").distinct().collect()]

    def squared_error(task: tuple[int, int, int]) -> tuple[int, float]:
        trees, depth, fold = task
        model = ml_train_forest(rows.filter(F.col("_fold") != fold), cols, label, trees, depth, seed)
        miss = F.col(label).cast("double") - F.col("prediction")
        return tuple(ml_score(model, rows.filter(F.col("_fold") == fold), cols).agg(F.count(miss), F.sum(miss * miss)).first())

    tasks = [(trees, depth, fold) for trees, depth in settings for fold in filled]
    with ThreadPoolExecutor(parallel) as pool:
        errors = dict(zip(tasks, pool.map(squared_error, tasks), strict=True))
    out = []
    for trees, depth in settings:
        counts, sums = zip(*(errors[trees, depth, fold] for fold in filled), strict=True)
        out.append((trees, depth, sum(counts), (sum(sums) / sum(counts)) ** 0.5))
    return out


def ml_holdout(df: DataFrame, key: str | None, test_fraction: float = 0.2, seed: int | None = None):
    """``(train, test)``: a split on an md5 bucket of ``key`` (stable), or a random split without a key."""
    if key is None:
        return tuple(df.randomSplit([1 - test_fraction, test_fraction], seed))
    flag = holdout_flag(key, int(round(test_fraction * 100)))
    return df.filter(~flag), df.filter(flag)


def ml_synthetic_data(spark, n: int = 100, features: int = 10, seed: int = 0) -> DataFrame:
    """A regression table of ``n`` rows: hash-derived features in [0, 1) and a linear label with noise.

    Rows are generated on the executors from ``spark.range``, so ``n`` can be large.
    """
    df = spark.range(n)
    cols = {f"x{i}": (F.abs(F.xxhash64("id", F.lit(seed), F.lit(i))) % 1_000_000) / 1_000_000.0
            for i in range(features)}
    df = df.withColumns(cols)
    label = F.lit(0.0)
    for i in range(features):
        label = label + F.lit(float(i + 1)) * F.col(f"x{i}")
    noise = (F.abs(F.xxhash64("id", F.lit(seed), F.lit(-1))) % 1000) / 10_000.0
    return df.withColumn("label", label + noise)


def ml_retrain(df: DataFrame, cols: Sequence[str], label: str, experiment: str, run_id: str, root: str,
               trees: int = 10, depth: int = 5, seed: int = 42) -> DataFrame:
    """Refit the forest on current data, measure it on the training rows, save it under
    ``<root>/models/<run_id>`` and append a run record to ``<root>/runs``; returns the run record."""
    spark = df.sparkSession
    train = complete_rows(df, [*cols, label])
    model = ml_train_forest(train, cols, label, trees, depth, seed)
    model.write().overwrite().save(f"{root}/models/{run_id}")
    metrics = ml_evaluate(ml_score(model, train, cols), label)
    run = metrics.select(F.lit(experiment).alias("experiment"), F.lit(run_id).alias("run_id"),
                         F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"),
                         F.col("rows").alias("train_rows"), "rmse", "r2",
                         F.current_timestamp().alias("run_at"))
    run.write.mode("append").parquet(f"{root}/runs")
    return read_runs(spark, root).filter(F.col("run_id") == run_id)


def read_runs(spark, root: str) -> DataFrame:
    """The runs table under ``root``; records written by older versions with fewer columns read as nulls."""
    return spark.read.option("mergeSchema", "true").parquet(f"{root}/runs")
