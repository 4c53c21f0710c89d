"""Models are measured on rows they were not trained on."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from liveplex.plans import queries as Q


def test_gift_propensity_beats_chance_on_held_out(spark, data_dir):
    scored = Q.gift_propensity_model(spark, f"{data_dir}/sf0.01")
    test = scored.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    assert test.count() > 0 and scored.where(F.col("split") == "train").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label") \
        .evaluate(test)
    assert auc > 0.55
    chatters = Q.chats(spark, f"{data_dir}/sf0.01").select("bj_id", "b_start_time", "user_id").distinct()
    assert scored.count() == chatters.count()


def test_viewer_segments_cover_every_viewer(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    seg = Q.viewer_segments(spark, base)
    viewers = (Q.chats(spark, base).select("user_id")
               .union(Q.gifts(spark, base).select("user_id")).distinct())
    assert seg.count() == viewers.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
