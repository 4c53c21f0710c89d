"""Models over viewer activity, trained with Spark ML.

Features are aggregates of a viewer's chat (and gift) lines, computed with
partial aggregation; the estimators are Spark ML's distributed ones. Splits
into training and held-out rows are a deterministic hash of the viewer id, so
reruns give the same split and one viewer never lands on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveplex.session import ensure_checkpoint_dir

BROADCAST = ["bj_id", "b_start_time"]
PROPENSITY_FEATURES = ["n_lines", "n_minutes", "active_minutes", "mean_chars",
                       "minutes_after_start", "n_nicknames"]
SEGMENT_FEATURES = ["chat_lines", "broadcasts", "broadcasters", "gift_lines", "balloons",
                    "mean_chars"]


def holdout_split(user_col: str, test_share: float = 0.2):
    """'test' for a stable hash share of viewers, else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(user_col)), F.lit(1000))
    return F.when(bucket < int(test_share * 1000), F.lit("test")).otherwise(F.lit("train"))


def chatter_features(chats: DataFrame, gifts: DataFrame, cutoff_minutes: int = 60) -> DataFrame:
    """One row per (broadcast, chatter): early chat activity and whether a gift follows.

    Features see only lines before the cutoff, counted from the broadcast's start,
    and the label only gifts from the cutoff on. Who chats later has no activity yet.
    """
    cutoff = F.col("b_start_time") + cutoff_minutes * 60_000
    chatters = chats.select(*BROADCAST, "user_id").distinct()
    feats = (chats.where(F.col("chat_now") < cutoff).groupBy(*BROADCAST, "user_id")
             .agg(F.count(F.lit(1)).cast("double").alias("n_lines"),
                  F.count_distinct(F.floor(F.col("chat_now") / 60000)).cast("double").alias("n_minutes"),
                  ((F.max("chat_now") - F.min("chat_now")) / 60000.0).alias("active_minutes"),
                  F.avg(F.length("chat_text")).alias("mean_chars"),
                  ((F.min("chat_now") - F.first("b_start_time")) / 60000.0).alias("minutes_after_start"),
                  F.count_distinct("user_nick").cast("double").alias("n_nicknames")))
    feats = chatters.join(feats, BROADCAST + ["user_id"], "left").na.fill(0.0, PROPENSITY_FEATURES)
    gifted = gifts.where(F.col("now_time") >= cutoff).select(*BROADCAST, "user_id").distinct().withColumn("label", F.lit(1.0))
    return (feats.join(gifted, BROADCAST + ["user_id"], "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .withColumn("split", holdout_split("user_id")))


def gift_propensity(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """Train a logistic regression on chat features; score every chatter.

    Returns every (broadcast, chatter) with its label, split and predicted
    probability of gifting; held-out rows measure the model.
    """
    rows = chatter_features(chats, gifts)
    for c in PROPENSITY_FEATURES:
        rows = rows.withColumn(c, F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    # Stored once, as scaling, training and scoring would each derive them from the logs anew.
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(*BROADCAST, "user_id", "split", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"))


def viewer_features(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """One row per viewer with chat and gift activity."""
    c = (chats.groupBy("user_id")
         .agg(F.count(F.lit(1)).cast("double").alias("chat_lines"),
              F.count_distinct(*BROADCAST).cast("double").alias("broadcasts"),
              F.count_distinct("bj_id").cast("double").alias("broadcasters"),
              F.avg(F.length("chat_text")).alias("mean_chars")))
    g = (gifts.groupBy("user_id")
         .agg(F.count(F.lit(1)).cast("double").alias("gift_lines"),
              F.sum(F.greatest(F.col("balloon_num"), F.lit(0)).cast("double")).alias("balloons")))
    return (c.join(g, "user_id", "full")
            .na.fill(0.0, SEGMENT_FEATURES))


def viewer_segments(chats: DataFrame, gifts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster viewers into ``k`` behaviour segments (k-means on scaled log features)."""
    rows = viewer_features(chats, gifts)
    for c in SEGMENT_FEATURES:
        rows = rows.withColumn(c, F.log1p(F.col(c)))
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("user_id", F.col("segment").cast("int").alias("segment"),
                                        *[F.expm1(c).alias(c) for c in SEGMENT_FEATURES])
