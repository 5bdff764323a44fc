"""Volatility models: tuned regressors and weighted boosted trees."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressionModel, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.models.tuning import best_params_text, grid, tune
from driftwood.operators import market as M
from driftwood.operators.columns import cast_columns, select_features
from driftwood.operators.metrics import regression_metrics, rmspe
from driftwood.operators.sampling import hash_split, multi_split, split_by_group
from driftwood.runtime import run_dir
from driftwood.sources.files import write_table
from driftwood.sources.models import load_model, save_model
from driftwood.sources.tables import read_table

ID_COLUMNS = ["time_id", "row_id", "target"]
KEYS = ["stock_id", "time_id"]


def feature_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build and store the feature table, then read it back with numeric types."""
    feats = M.volatility_features(read_table(spark, root, "order_book"), read_table(spark, root, "trades"),
                                  read_table(spark, root, "vol_targets"))
    write_table(feats, out)
    stored = cast_columns(spark.read.parquet(out), KEYS, "long")
    return cast_columns(stored, feature_columns(stored, [*KEYS, "row_id"]), "double")


def feature_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    """Numeric columns except ``exclude``, in name order."""
    return select_features(df, exclude)[1]


REGRESSORS = {
    "linear": (lambda: LinearRegression(), {"maxIter": [10, 15, 20]}),
    "gbt": (lambda: GBTRegressor(seed=1), {"maxIter": [10, 15, 20], "maxDepth": [3, 5, 10]}),
    "tree": (lambda: DecisionTreeRegressor(seed=1), {"maxDepth": [3, 5, 9]}),
    "forest": (lambda: RandomForestRegressor(seed=1), {"maxDepth": [3, 5, 7]}),
}


def volatility_regression(spark: SparkSession, root: str, folds: int = 5, out: str | None = None,
                          models: list[str] | None = None) -> DataFrame:
    """Tune four regressors on the feature table and compare them on test rows."""
    base = out or run_dir(spark, "volatility_regression")
    table = feature_table(spark, root, f"{base}/features")
    feats = feature_columns(table, ID_COLUMNS)
    assembled = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="skip").transform(table)
    assembled = assembled.select(*KEYS, F.col("target").alias("label"), "features").cache()
    n_all, n_kept = table.count(), assembled.count()
    split = hash_split(assembled, KEYS, 0.3, seed=1)
    train = split.filter(F.col("split") == "train").drop("split").cache()
    test = split.filter(F.col("split") == "test").drop("split").cache()
    n_train, n_test = train.count(), test.count()
    evaluator = RegressionEvaluator(metricName="rmse")
    rows = []
    for name in models or list(REGRESSORS):
        make, params = REGRESSORS[name]
        est = make()
        cv = tune(est, grid(est, **params), evaluator, train, KEYS, folds, seed=7)
        cv.bestModel.write().overwrite().save(f"{base}/models/{name}")
        m = regression_metrics(cv.bestModel.transform(test))
        rows.append((name, m["rmse"], m["mae"], m["r2"], best_params_text(cv), n_train, n_test, n_all - n_kept))
    for d in (assembled, train, test):
        d.unpersist()
    schema = ("model string, rmse double, mae double, r2 double, best_params string, "
              "n_train long, n_test long, n_skipped long")
    board = spark.createDataFrame(rows, schema)
    write_table(board, f"{base}/leaderboard")
    return board


def train_saved_model(table: DataFrame, path: str) -> str:
    """Fit a forest on the training buckets of a feature table and save it with its preparation.

    Missing features take the training mean inside the saved pipeline. Rows
    weigh 1 / target^2, which makes squared percentage errors count. Equal
    rows give equal trees: rows are sorted within a fixed number of
    partitions, and features are read in single precision, because the last
    digits of a sum depend on the order in which its terms arrived.
    """
    spark = table.sparkSession
    feats = feature_columns(table, ID_COLUMNS)
    split = split_by_group(table.select(*KEYS), ["stock_id"], KEYS, weights=(2, 1), seed=24)
    train = (table.join(split, KEYS).filter((F.col("split") == "train") & (F.col("target") != 0)).drop("split")
             .withColumn("weight", 1 / F.pow("target", F.lit(2.0)))
             .repartition(spark.sparkContext.defaultParallelism, *KEYS).sortWithinPartitions(*KEYS).cache())
    single, filled = ([f"{c}_{kind}" for c in feats] for kind in ("single", "filled"))
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(f'float({c}) AS {s}' for c, s in zip(feats, single))} FROM __THIS__"),
        Imputer(inputCols=single, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
        RandomForestRegressor(labelCol="target", weightCol="weight", numTrees=50, maxDepth=6, minInstancesPerNode=5, seed=1)])
    save_model(pipeline.fit(train), path)
    train.unpersist()
    return path


def score_buckets(table: DataFrame, path: str) -> DataFrame:
    """(stock_id, time_id, prediction) of every row of a feature table by the model saved at ``path``."""
    return load_model(path).transform(table).select(*KEYS, "prediction")


def volatility_saved_model_scoring(spark: SparkSession, root: str, model: str | None = None,
                                   out: str | None = None) -> DataFrame:
    """Score the test buckets with the model saved at ``model``; without one, it is trained and saved first."""
    base = out or run_dir(spark, "volatility_scoring")
    table = feature_table(spark, root, f"{base}/features")
    model = model or train_saved_model(table, f"{base}/model")
    test = split_by_group(table.select(*KEYS), ["stock_id"], KEYS, weights=(2, 1), seed=24).filter(F.col("split") == "test")
    scored = score_buckets(table.join(test.select(*KEYS), KEYS, "left_semi"), model)
    return spark.read.parquet(write_table(scored, f"{base}/predictions"))


MISSING_SENTINEL = -1.0e6

PRESETS = {
    0: dict(stepSize=0.05, seed=2021, maxDepth=5, minInstancesPerNode=500, subsamplingRate=0.72,
            featureSubsetStrategy="0.5", maxBins=100),
    1: dict(stepSize=0.25, seed=42, maxDepth=4, minInstancesPerNode=700, subsamplingRate=0.9,
            featureSubsetStrategy="0.8"),
}


#: Share by which the validation error must still fall for more trees to be worth it.
STILL_FALLING = 0.03


def boosted_trees(train: DataFrame, valid: DataFrame, settings: dict, first_trees: int) -> GBTRegressionModel:
    """Weighted boosted trees, as many as give the least validation error.

    The number of trees doubles as long as the last quarter of them still
    lowers the error by more than ``STILL_FALLING``. Equal seeds repeat the
    earlier trees, so this is one ever longer sequence.
    """
    trees = first_trees
    while True:
        gbt = GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", maxIter=trees, **settings)
        model = gbt.fit(train)
        losses = model.evaluateEachIteration(valid, "squared")
        if min(losses) >= (1 - STILL_FALLING) * min(losses[:-(-3 * trees // 4)]):
            best = losses.index(min(losses)) + 1
            return model if best == trees else gbt.setMaxIter(best).fit(train)
        trees *= 2


def volatility_weighted_boosting(spark: SparkSession, root: str, first_trees: int = 20,
                                 out: str | None = None) -> DataFrame:
    """Boosted trees weighted by 1 / target^2, two presets, their number chosen on validation rows."""
    base = out or run_dir(spark, "volatility_boosting")
    table = feature_table(spark, root, f"{base}/features").filter(F.col("target") != 0)
    table = table.withColumn("weight", F.lit(1.0) / (F.col("target") * F.col("target")))
    indexer = StringIndexer(inputCol="stock_id", outputCol="stock_idx", handleInvalid="keep").fit(table)
    # one column per stock, so that trees need no bin for each
    encoder = OneHotEncoder(inputCol="stock_idx", outputCol="stock", dropLast=False)
    feats = ["stock"] + feature_columns(table, ID_COLUMNS + ["stock_id", "weight"])
    # trees need every value; a far-away sentinel lets a split isolate missing features
    table = table.fillna(MISSING_SENTINEL, subset=feats[1:])
    indexed = indexer.transform(table)
    indexed = encoder.fit(indexed).transform(indexed)
    data = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep").transform(indexed)
    data = data.select(*KEYS, F.col("target").alias("label"), "weight", "features")
    parts = hash_split(data, KEYS, 0.3, seed=1)
    train_all = parts.filter(F.col("split") == "train").drop("split")
    test = parts.filter(F.col("split") == "test").drop("split").cache()
    tv = multi_split(train_all, KEYS, [0.8, 0.2], ["train", "valid"], seed=2021, out="part")
    train = tv.filter(F.col("part") == "train").drop("part").cache()
    valid = tv.filter(F.col("part") == "valid").drop("part").cache()
    rows = []
    for preset, cfg in PRESETS.items():
        model = boosted_trees(train, valid, cfg, first_trees)
        save_model(model, f"{base}/models/preset_{preset}")
        rows.append((preset, rmspe(model.transform(valid)), rmspe(model.transform(test)), model.getNumTrees))
    for d in (test, train, valid):
        d.unpersist()
    board = spark.createDataFrame(rows, "preset int, rmspe_valid double, rmspe_test double, n_trees int")
    write_table(board, f"{base}/leaderboard")
    return board
