"""A cart-propensity model: the chance that a product view is added to cart.

Features come from the view itself (time on page, scroll depth, clicked
recommendations, wishlist flag) and its hour of day.  The model is a
logistic regression trained with Spark MLlib, which fits by distributed
gradient aggregation over the partitions; no data is collected to the
driver.  Views are split into training and held-out sets by a hash of the
view's identity, so the split is reproducible and independent of
partitioning.  Every view is scored, including those used for training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("time_on_page", "scroll_depth_percent", "clicked_recommendations",
            "wishlisted", "view_hour")
VIEW_KEY = ("ds", "user_id", "view_time", "product_id")


@dataclass
class PropensityResult:
    model: PipelineModel
    scored: DataFrame
    held_out_auc: float


def _features(views: DataFrame) -> DataFrame:
    return views.select(
        *VIEW_KEY, "added_to_cart",
        F.coalesce(F.col("time_on_page"), F.lit(0)).cast("double").alias("time_on_page"),
        F.coalesce(F.col("scroll_depth_percent"), F.lit(0)).cast("double")
         .alias("scroll_depth_percent"),
        F.coalesce(F.col("clicked_recommendations"), F.lit(0)).cast("double")
         .alias("clicked_recommendations"),
        F.coalesce(F.col("added_to_wishlist").cast("double"), F.lit(0.0)).alias("wishlisted"),
        F.hour("view_time").cast("double").alias("view_hour"),
        (F.pmod(F.xxhash64(*VIEW_KEY), F.lit(10)) < 8).alias("is_training"))


def train_cart_propensity(views: DataFrame, reg_param: float = 0.01,
                          max_iter: int = 50) -> PropensityResult:
    """Fit on the training split, measure AUC on the held-out split, score all."""
    data = _features(views)
    labelled = data.filter(F.col("added_to_cart").isNotNull()).withColumn(
        "label", F.col("added_to_cart").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label",
                           regParam=reg_param, maxIter=max_iter, standardization=True),
    ])
    model = pipeline.fit(labelled.filter("is_training"))
    held_out = model.transform(labelled.filter(~F.col("is_training")))
    auc = BinaryClassificationEvaluator(labelCol="label",
                                        rawPredictionCol="rawPrediction").evaluate(held_out)
    scored = model.transform(data).select(
        *VIEW_KEY, "added_to_cart", "is_training",
        vector_to_array("probability")[1].alias("cart_probability"))
    return PropensityResult(model, scored, float(auc))
