"""House-price model jobs: retrain and record a run, score new rows, and a held-out evaluation."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ml import (complete_rows, cross_validate_forests, holdout_flag, ml_evaluate, ml_retrain,
                                 ml_score, ml_train_forest, read_runs)
from sluice.operators.profile import feature_drift
from sluice.session import checkpoint_base, use_utc
from sluice.sources.files import read_table

FEATURES = ["square_feet", "bedrooms", "bathrooms", "age_years"]
LABEL = "price"
EXPERIMENT = "house-price-prediction"
#: Trees and greatest depth of the forests that are compared, the cheapest first.
FOREST_SETTINGS = [(trees, depth) for trees in (10, 50) for depth in (3, 5, 8)]


def model_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the house-price models and runs table for the training table in ``tables_dir`` live.

    The folder is shared (below the checkpoint folder) and keyed by the
    training table's location, so scoring always loads a model trained on
    the same table.
    """
    source = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_base(spark)}/sluice/models/{EXPERIMENT}/{source}"


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, tables_dir, "house_prices"), [*FEATURES, LABEL])


def latest_model_path(spark: SparkSession, root: str) -> str | None:
    """The model of the most recent run recorded under ``root``, or None before the first run."""
    try:
        runs = read_runs(spark, root)
    except AnalysisException:
        return None
    if "run_id" not in runs.columns:
        return None
    last = runs.filter(F.col("run_id").isNotNull()).orderBy(F.col("run_at").desc()).select("run_id").limit(1).first()
    return f"{root}/models/{last['run_id']}" if last else None


def house_price_retrain(spark: SparkSession, tables_dir: str, root: str | None = None,
                        trees: int = 10, depth: int = 5, seed: int = 42) -> DataFrame:
    """Refit the forest on current data, measure it on the training rows, save it and append a run record."""
    use_utc(spark)
    root = root or model_root(spark, tables_dir)
    run = ml_retrain(read_table(spark, tables_dir, "house_prices"), FEATURES, LABEL, EXPERIMENT,
                     uuid.uuid4().hex, root, trees, depth, seed)
    return run.select("experiment", "num_trees", "max_depth", "train_rows", "rmse", "r2")


def house_price_scoring(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score new houses with the latest saved model (one is trained first if none has been saved)."""
    use_utc(spark)
    root = root or model_root(spark, tables_dir)
    path = latest_model_path(spark, root)
    if path is None:
        house_price_retrain(spark, tables_dir, root)
        path = latest_model_path(spark, root)
    scored = ml_score(PipelineModel.load(path), read_table(spark, tables_dir, "new_houses"), FEATURES)
    return scored.select("id", "prediction")


def house_price_model_choice(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compare forest settings by cross-validation, record a run for each and save the best one's model.

    The setting with the smallest error on unseen rows is refitted on all rows; with equal errors the
    cheaper one wins. Models and runs lie in a folder of their own, so daily scoring keeps its model
    until someone passes that folder to :func:`house_price_scoring`. Only the run with a saved model
    has a ``run_id``.
    """
    use_utc(spark)
    root = root or f"{model_root(spark, tables_dir)}/choice"
    rows = _training_rows(spark, tables_dir)
    measured = cross_validate_forests(rows, FEATURES, LABEL, "id", FOREST_SETTINGS)
    trees, depth = min(measured, key=lambda m: m[3])[:2]
    run_id = uuid.uuid4().hex
    ml_train_forest(rows, FEATURES, LABEL, trees, depth).write().save(f"{root}/models/{run_id}")
    runs = spark.createDataFrame(measured, "num_trees int, max_depth int, rows bigint, rmse double")
    chosen = (F.col("num_trees") == trees) & (F.col("max_depth") == depth)
    runs = runs.withColumn("chosen", chosen)
    (runs.select(F.lit(EXPERIMENT).alias("experiment"), F.when(F.col("chosen"), F.lit(run_id)).alias("run_id"), "num_trees", "max_depth",
                 F.col("rows").alias("train_rows"), "rmse", F.current_timestamp().alias("run_at"))
     .coalesce(1).write.mode("append").parquet(f"{root}/runs"))
    return runs


def ml_holdout_eval(spark: SparkSession, tables_dir: str, test_percent: int = 20) -> DataFrame:
    """Fit on an md5-of-id 80 percent split and report rows, R² and RMSE on both parts."""
    use_utc(spark)
    rows = _training_rows(spark, tables_dir).withColumn("_test", holdout_flag("id", test_percent))
    model = ml_train_forest(rows.filter(~F.col("_test")), FEATURES, LABEL)
    scored = ml_score(model, rows, FEATURES)
    parts = []
    for name, flag in (("train", False), ("test", True)):
        m = ml_evaluate(scored.filter(F.col("_test") == flag), LABEL)
        parts.append(m.select(F.lit(name).alias("split"), "rows", "r2", "rmse"))
    return parts[0].unionByName(parts[1])


def house_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the houses to be scored still resemble the training rows, feature by feature."""
    old, new = (read_table(spark, tables_dir, t) for t in ("house_prices", "new_houses"))
    return feature_drift(old, new, FEATURES)
