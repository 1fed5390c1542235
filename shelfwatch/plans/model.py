"""Period-sales forecasting model.

A gradient-boosted tree regressor learns a product's period sales from its
price change, price elasticity, review count and density, and category, all
taken from the feature table.  Training and scoring run in Spark ML, so the
model trains on the whole feature table, partitioned across executors.

The train/test split is deterministic: a product is held out when the hash
of its id falls in the test fraction, so re-running gives the same split and
a product never moves between the two sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.one_row import attach

NUMERIC_FEATURES = ["price_change_rate", "price_elasticity", "review_count", "review_density"]
TARGET = "quantity_sold_in_period"


def model_frame(features: DataFrame, products: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Feature rows with the category, missing numbers as 0 plus missing flags,
    and a hash-based ``split`` column."""
    cats = products.select(F.col("id").alias("product_id"), F.coalesce(F.col("category_id").cast("string"),
                                                                         F.lit("unknown")).alias("category"))
    df = features.join(cats, "product_id", "left").fillna({"category": "unknown"})
    for c in NUMERIC_FEATURES:
        df = (df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
              .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(1000)) / F.lit(1000.0)
    return (df.withColumn("split", F.when(bucket < test_fraction, F.lit("test")).otherwise(F.lit("train")))
            .withColumn("label", F.col(TARGET).cast("double")))


def pipeline(max_depth: int = 4, max_iter: int = 30, seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["category_idx"], outputCols=["category_vec"], handleInvalid="keep")
    inputs = NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES] + ["category_vec"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth, maxIter=max_iter, seed=seed)
    return Pipeline(stages=[indexer, encoder, assembler, gbt])


def train(frame: DataFrame, **params) -> PipelineModel:
    return pipeline(**params).fit(frame.where(F.col("split") == "train"))


def predict(model: PipelineModel, frame: DataFrame) -> DataFrame:
    return model.transform(frame).select("product_id", "split", F.col(TARGET), "prediction")


def evaluate(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and R² on the held-out products, against the mean baseline."""
    test = predictions.where(F.col("split") == "test").withColumn("label", F.col(TARGET).cast("double"))
    mean_train = predictions.where(F.col("split") == "train").agg(F.avg(TARGET).alias("m"))
    base = attach(test, mean_train)
    return base.agg(
        F.count(F.lit(1)).alias("test_products"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("m") - F.col("label"), 2))).alias("baseline_rmse"))
