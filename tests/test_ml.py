from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sluice.operators.ml import complete_rows, cross_validate_forests, ml_evaluate, ml_score
from sluice.plans import ml


def test_retrain_beats_the_mean_and_reloads_identically(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    run = ml.house_price_retrain(spark, tables, root=scratch).collect()
    assert len(run) == 1
    r = run[0]
    train = complete_rows(spark.read.parquet(f"{tables}/house_prices.parquet"), [*ml.FEATURES, ml.LABEL])
    n = train.count()
    std = train.agg(F.stddev_pop(F.col("price").cast("double"))).first()[0]
    assert (r["experiment"], r["num_trees"], r["max_depth"], r["train_rows"]) == (
        "house-price-prediction", 10, 5, n)
    assert r["r2"] > 0.5 and r["rmse"] < std
    model = PipelineModel.load(ml.latest_model_path(spark, scratch))
    before = ml.house_price_scoring(spark, tables, root=scratch).collect()
    again = ml_score(PipelineModel.load(ml.latest_model_path(spark, scratch)),
                     spark.read.parquet(f"{tables}/new_houses.parquet"), ml.FEATURES).select("id", "prediction")
    assert sorted(map(tuple, before)) == sorted(map(tuple, again.collect()))
    assert model is not None
    runs = spark.read.parquet(f"{scratch}/runs").count()
    ml.house_price_retrain(spark, tables, root=scratch)
    assert spark.read.parquet(f"{scratch}/runs").count() == runs + 1


def test_scoring_laws(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    ml.house_price_retrain(spark, tables, root=scratch)
    scored = ml.house_price_scoring(spark, tables, root=scratch)
    houses = spark.read.parquet(f"{tables}/new_houses.parquet")
    assert scored.count() == houses.count()
    labels = complete_rows(spark.read.parquet(f"{tables}/house_prices.parquet"), [*ml.FEATURES, ml.LABEL])
    lo, hi = labels.agg(F.min("price").cast("double"), F.max("price").cast("double")).first()
    joined = houses.join(scored, "id")
    incomplete = F.lit(False)
    for c in ml.FEATURES:
        incomplete = incomplete | F.col(c).isNull()
    assert joined.filter(incomplete & F.col("prediction").isNotNull()).count() == 0
    assert joined.filter(~incomplete & F.col("prediction").isNull()).count() == 0
    assert joined.filter(F.col("prediction").isNotNull() & ((F.col("prediction") < lo) | (F.col("prediction") > hi))).count() == 0
    per_features = joined.filter(~incomplete).groupBy(*ml.FEATURES).agg(F.countDistinct("prediction").alias("k"))
    assert per_features.filter("k > 1").count() == 0


def test_holdout_split_and_quality(spark, data_root):
    tables = f"{data_root}/sf0.01"
    out = {r["split"]: r for r in ml.ml_holdout_eval(spark, tables).collect()}
    assert set(out) == {"train", "test"}
    assert out["test"]["r2"] > 0.5
    rows = complete_rows(spark.read.parquet(f"{tables}/house_prices.parquet"), [*ml.FEATURES, ml.LABEL]).count()
    assert out["train"]["rows"] + out["test"]["rows"] == rows


def test_evaluate_formula(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "y double, prediction double")
    r = ml_evaluate(df, "y").first()
    sse = 1 + 0 + 4
    sst = 2.0
    assert abs(r["rmse"] - (sse / 3) ** 0.5) < 1e-12 and abs(r["r2"] - (1 - sse / sst)) < 1e-12


def test_every_row_is_predicted_once_by_a_forest_that_never_saw_it(spark):
    # the label is noise tied to the row, so that only a forest that saw a row can predict it well
    rows = spark.range(400).select("id", (F.xxhash64("id") % 1000 / 1000).alias("x"), (F.xxhash64("id", F.lit(1)) % 1000).cast("double").alias("y"))
    spread = rows.agg(F.stddev_pop("y")).first()[0]
    out = cross_validate_forests(rows, ["x"], "y", "id", [(5, 8), (5, 2)])
    assert [o[:3] for o in out] == [(5, 8, 400), (5, 2, 400)] and all(o[3] > 0.95 * spread for o in out)


def test_model_choice_saves_the_best_setting(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    runs = ml.house_price_model_choice(spark, tables, root=scratch).collect()
    rows = complete_rows(spark.read.parquet(f"{tables}/house_prices.parquet"), [*ml.FEATURES, ml.LABEL])
    best = min(runs, key=lambda r: (r["rmse"], r["num_trees"], r["max_depth"]))
    assert [r for r in runs if r["chosen"]] == [best] and {(r["num_trees"], r["max_depth"]) for r in runs} == set(ml.FOREST_SETTINGS)
    assert {r["rows"] for r in runs} == {rows.count()} and best["rmse"] < rows.agg(F.stddev_pop(F.col("price").cast("double"))).first()[0]
    assert spark.read.parquet(f"{scratch}/runs").count() == len(runs)
    forest = PipelineModel.load(ml.latest_model_path(spark, scratch)).stages[-1]
    assert forest.getNumTrees == best["num_trees"] and ml.house_price_scoring(spark, tables, root=scratch).count() > 0
