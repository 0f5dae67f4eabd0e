"""Predicting failed dining sessions from the behaviour of the visits that led to them.

Features per order come from its visits (browsers, visits, events, engagement) and from
its transition-button clicks; the label is the order's current session outcome. Orders are
split by a seeded hash of the order id (stable across runs and partitionings), a logistic
regression is trained with Spark ML on the training split, and every order is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.labels import is_transition
from tabletrail.session import save_and_reload

FEATURES = ("visitors", "visits", "events", "engagement_msec", "transition_clicks", "transition_msec")
TRAIN_SHARE = 80


def order_features(journeys: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per order: journey counts and transition clicks (count and engagement), log-scaled."""
    clicks = (prepared.filter((F.col("event_name") == "Click") & is_transition("css_label")
                              & F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("transition_clicks"),
                   F.coalesce(F.sum("engagement_time_msec"), F.lit(0)).alias("transition_msec")))
    joined = journeys.join(clicks, "order_id", "left")
    cols = [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in FEATURES]
    return joined.select("order_id", "session_status", *cols)


def split_orders(features: DataFrame, seed: int = 7, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Adds ``label`` (1 failed, 0 success, null otherwise) and ``split``."""
    label = (F.when(F.col("session_status") == "Failed", 1.0)
             .when(F.col("session_status") == "Success", 0.0))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(100))
    split = (F.when(label.isNull(), F.lit("unlabelled"))
             .when(bucket < train_share, F.lit("train")).otherwise(F.lit("test")))
    return features.withColumn("label", label).withColumn("split", split)


def failed_session_classifier(journeys: DataFrame, prepared: DataFrame, seed: int = 7) -> DataFrame:
    """One row per order: its split and the predicted probability of a failed session."""
    # Scaling, training and scoring each read the features, often several times.
    data = save_and_reload(split_orders(order_features(journeys, prepared), seed), "order-features")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("order_id", "split", vector_to_array("probability")[1].alias("p_failed"))


def roc_auc(scored: DataFrame, score: str, label: str = "label") -> float:
    """Area under the ROC curve of a score against 0/1 labels (ties count half)."""
    ranked = scored.filter(F.col(label).isNotNull()).groupBy(score).agg(
        F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    acc = ranked.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    row = acc.agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
                  F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not row.p or not row.n:
        return float("nan")
    return float(row.u) / (float(row.p) * float(row.n))
