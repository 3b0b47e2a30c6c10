"""A price estimate for a plate from its features and past highest offers.

Features come from the plate text (digit count, distinct digits, longest
run of one digit, repeated digits, leading digit, trailing zeros, the 'TI '
prefix). The target is the log of the plate's highest offer. Training and
scoring are Spark ML jobs (a gradient-boosted tree regressor), so both run
distributed; plates are split into training and held-out sets by a hash of
the plate without its prefix, so that both spellings of a plate are on one side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged

FEATURES = (
    "digit_count",
    "distinct_digits",
    "longest_run",
    "repeated_digits",
    "leading_digit",
    "trailing_zeros",
    "has_prefix",
)

# Share of plates (by hash) held out from training to measure accuracy.
HOLDOUT_BUCKETS = 5


def plate_features(plate: str = "plate_number") -> dict[str, Column]:
    p = F.col(plate)
    digits = F.regexp_replace(p, "[^0-9]", "")
    runs = F.regexp_extract_all(digits, F.lit(r"((\d)\2*)"), 1)
    return {
        "digit_count": F.length(digits).cast("double"),
        "distinct_digits": F.size(F.array_distinct(F.split(digits, ""))).cast("double"),
        "longest_run": F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).cast("double"),
        "repeated_digits": F.greatest(F.length(digits) - F.size(F.array_distinct(F.split(digits, ""))), F.lit(0)).cast("double"),
        "leading_digit": F.coalesce(F.substring(digits, 1, 1).try_cast("double"), F.lit(-1.0)),
        "trailing_zeros": F.length(F.regexp_extract(digits, "(0*)$", 1)).cast("double"),
        "has_prefix": p.startswith("TI ").cast("double"),
    }


def plate_table(snapshots: DataFrame) -> DataFrame:
    """One row per plate: its features, highest offer and held-out flag."""
    plates = snapshots.groupBy("plate_number").agg(F.max("current_offer").alias("final_price"))
    return plates.withColumns(plate_features()).withColumn(
        "held_out", F.pmod(F.xxhash64(F.regexp_replace("plate_number", "^TI ", "")), F.lit(HOLDOUT_BUCKETS)) == 0
    )


@dataclass
class PriceModel:
    model: PipelineModel
    holdout_rmse_log: float
    baseline_rmse_log: float


def train_price_model(plates: DataFrame, seed: int = 7) -> PriceModel:
    """Fits the regressor on plates with an offer, outside the held-out set."""
    labelled = plates.where(F.col("final_price").isNotNull()).withColumn("label", F.log1p("final_price"))
    train = labelled.where(~F.col("held_out"))
    test = labelled.where(F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    if test.isEmpty():
        return PriceModel(model, float("nan"), float("nan"))
    rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return PriceModel(model, rmse, baseline)


def plate_price_estimate(snapshots: DataFrame) -> tuple[DataFrame, PriceModel | None]:
    """Estimated price for every plate, with the fitted model and its held-out error.

    Where no plate has an offer to learn from, there is no model and all estimates are null.
    """
    plates = staged(plate_table(snapshots), "plate-features")
    fitted = None if plates.where("final_price IS NOT NULL AND NOT held_out").isEmpty() else train_price_model(plates)
    estimated = fitted.model.transform(plates) if fitted else plates.withColumn("prediction", F.lit(None).cast("double"))
    scored = estimated.select(
        "plate_number",
        F.col("digit_count").cast("int").alias("digit_count"),
        F.col("repeated_digits").cast("int").alias("repeated_digits"),
        F.col("has_prefix").cast("boolean").alias("has_prefix"),
        "final_price",
        F.round(F.expm1("prediction")).cast("int").alias("estimated_price"),
        "held_out",
    )
    return scored, fitted
