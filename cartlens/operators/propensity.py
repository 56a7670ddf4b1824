"""Buy propensity: learn from shoppers' views, favourites and cart adds how likely
each is to buy in the days that follow, and score every shopper.

The log is split by time: features are behaviour counts of the days before a cutoff,
the label is a purchase from the cutoff on. Scores then use equally many of the latest
days. The model is Spark ML's logistic regression, trained with distributed tree
aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.schema import BUY, CART, FAV, PV

FEATURES = ["pv", "fav", "cart"]


def shopper_features(clean: DataFrame, start: dt.date, cutoff: dt.date) -> DataFrame:
    """Per shopper: pv, fav and cart counts from ``start`` to the day before ``cutoff``,
    their log transforms, whether there was any event in that time (active), and whether
    the shopper bought from ``cutoff`` on."""
    before = (F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(cutoff))
    counts = clean.groupBy("user_id").agg(
        F.count_if(before & (F.col("behavior") == PV)).alias("pv"),
        F.count_if(before & (F.col("behavior") == FAV)).alias("fav"),
        F.count_if(before & (F.col("behavior") == CART)).alias("cart"),
        F.bool_or(before).alias("active"),
        F.bool_or((F.col("event_date") >= F.lit(cutoff)) & (F.col("behavior") == BUY)).alias("bought"),
    )
    return counts.select(
        "user_id",
        *FEATURES,
        *[F.log1p(F.col(c)).alias(f"log_{c}") for c in FEATURES],
        "active",
        F.col("bought").cast("double").alias("bought"),
    )


def time_split(clean: DataFrame) -> tuple[dt.date, dt.date, dt.date]:
    """First day, cutoff and last day of the log; a quarter of its days follow the cutoff."""
    first, last = clean.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None or first == last:
        raise ValueError("the log must cover at least two days")
    return first, last - dt.timedelta(days=max(1, ((last - first).days + 1) // 4) - 1), last


def fit(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=[f"log_{c}" for c in FEATURES], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="bought", regParam=reg, maxIter=50)
    return Pipeline(stages=[assembler, lr]).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """user_id, the features and buy_probability."""
    return model.transform(features).select(
        "user_id", *FEATURES, vector_to_array("probability")[1].alias("buy_probability")
    )


def holdout_auc(features: DataFrame, test_fraction: float = 0.25, seed: int = 17) -> float:
    """Area under the ROC curve on shoppers held out from training."""
    train, test = features.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    model = fit(train)
    evaluator = BinaryClassificationEvaluator(
        labelCol="bought", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(model.transform(test)))


def buy_propensity_model(clean: DataFrame) -> DataFrame:
    """Learn from the shoppers active before the cutoff; score every shopper by the latest
    days. A shopper without an event in those days is scored by counts of 0."""
    first, cutoff, last = time_split(clean)
    end = last + dt.timedelta(days=1)
    training = shopper_features(clean, first, cutoff).where("active").persist()
    try:
        model = fit(training)
    finally:
        training.unpersist()
    return score(model, shopper_features(clean, end - (cutoff - first), end))
