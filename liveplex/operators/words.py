"""Words of chat messages: which ones tell broadcasts apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST = ["bj_id", "b_start_time"]
WORD = r"[\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """All runs of letters and numbers in the lower-cased text, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def broadcast_keywords(chats: DataFrame, k: int = 10) -> DataFrame:
    """Per broadcast, the ``k`` words that set its chat apart from other broadcasts.

    A word scores its uses times the logarithm of how rare it is among broadcasts;
    equal scores rank by the word's bytes. Uses are counted before anything is
    joined, so that a word said everywhere has one row a broadcast.
    """
    uses = (chats.select(*BROADCAST, F.explode(words_of(F.col("chat_text"))).alias("word"))
            .groupBy(*BROADCAST, "word").agg(F.count(F.lit(1)).alias("n_uses")))
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_broadcasts"))
    total = chats.select(*BROADCAST).distinct().count()
    score = F.round(F.col("n_uses") * F.ln(F.lit(total) / F.col("n_broadcasts")), 6)
    best = Window.partitionBy(*BROADCAST).orderBy(F.col("score").desc(), "word")
    return (uses.join(spread, "word").withColumn("score", score)
            .withColumn("word_rank", F.row_number().over(best)).where(F.col("word_rank") <= k)
            .select(*BROADCAST, "word_rank", "word", "n_uses", "score"))
