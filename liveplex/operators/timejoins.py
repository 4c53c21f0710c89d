"""Time-proximity joins between one viewer's chat and gift cells.

Spark has no range join, and joining on the viewer alone compares every chat
of a busy viewer with every gift. Both joins here stay equi-joins:

* :func:`chats_near_gifts` puts chats into fixed time bins as wide as the
  window and copies each gift into the (at most two) bins its window touches,
  then equi-joins on (broadcast, viewer, bin) and applies the exact bound.
  A chat lies in one bin, so no pair is produced twice, and work grows with
  the output plus the input, not with the product of a viewer's rows.
* :func:`chats_after_gifts` has no upper bound, so its output is every
  (chat, gift) pair with ``chat_sec >= gift_sec - before``. On one timeline of
  both, a running count of gifts gives each gift its rank and tells each chat how
  many gifts it passes; the chat is expanded into exactly those ranks and
  equi-joined. Counts run inside time chunks and start from the sum of earlier
  chunks, so one busy viewer is spread over tasks. The work is proportional
  to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHO = ["bj_id", "family", "qualifier"]


def _sec(c):
    return F.floor(F.col(c) / 1000)


def chats_near_gifts(chat_cells: DataFrame, gift_cells: DataFrame,
                     before: int = 20, after: int = 20) -> DataFrame:
    """Pairs of a viewer's chat and gift cells in one broadcast within the window.

    A pair matches when ``gift_sec - before <= chat_sec <= gift_sec + after``
    in whole seconds. Both inputs need ``bj_id``, ``family``, ``qualifier``,
    ``key`` and ``ts``; chat cells also ``messages``, gift cells ``amount``.
    """
    width = max(before + after + 1, 1)
    chats = chat_cells.select(*WHO, F.col("key").alias("chat_key"), F.col("ts").alias("chat_ts"),
                              F.get(F.col("messages"), 0).alias("chat"),
                              _sec("ts").alias("chat_sec"))
    chats = chats.withColumn("bin", F.floor(F.col("chat_sec") / width))
    gifts = gift_cells.select(*WHO, F.col("key").alias("gift_key"), F.col("ts").alias("gift_ts"),
                              "amount", _sec("ts").alias("gift_sec"))
    gifts = gifts.withColumn("bin", F.explode(F.sequence(
        F.floor((F.col("gift_sec") - before) / width),
        F.floor((F.col("gift_sec") + after) / width))))
    return (gifts.join(chats, WHO + ["bin"])
            .where((F.col("chat_sec") >= F.col("gift_sec") - before)
                   & (F.col("chat_sec") <= F.col("gift_sec") + after))
            .select("family", "qualifier", "gift_key", "gift_ts", "amount",
                    "chat_key", "chat_ts", "chat"))


def chats_after_gifts(chat_cells: DataFrame, gift_cells: DataFrame,
                      before: int = 20, chunk_seconds: int = 3600) -> DataFrame:
    """Every (chat, gift) pair of a viewer with ``chat_sec >= gift_sec - before``.

    Inputs are the cells of one or more (family, qualifier) columns; pairs
    never cross a column.
    """
    who = ["family", "qualifier"]
    gifts = gift_cells.select(*who, (_sec("ts") - before).alias("t"), F.lit(0).alias("is_chat"), "key",
                              "ts", "amount", F.lit(None).cast("string").alias("chat"))
    chats = chat_cells.select(*who, _sec("ts").alias("t"), F.lit(1).alias("is_chat"), "key",
                              "ts", F.lit(None).cast(gift_cells.schema["amount"].dataType).alias("amount"),
                              F.get(F.col("messages"), 0).alias("chat"))
    # A gift precedes the chats of its threshold.
    timeline = gifts.unionByName(chats).withColumn("chunk", F.floor(F.col("t") / chunk_seconds))
    running = (Window.partitionBy(*who, "chunk").orderBy("t", "is_chat", "key")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*who).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    is_gift = 1 - F.col("is_chat")
    sums = (timeline.groupBy(*who, "chunk").agg(F.sum(is_gift).alias("n"))
            .select(*who, "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before")))
    counted = (timeline.withColumn("n", F.sum(is_gift).over(running)).join(sums, [*who, "chunk"])
               .withColumn("rank", F.col("n") + F.col("n_before")))
    ranked = counted.where("is_chat = 0").select(
        *who, "rank", F.col("key").alias("gift_key"), "amount", F.timestamp_millis("ts").alias("gift_ts"))
    passing = counted.where("is_chat = 1 AND rank > 0").select(
        *who, F.explode(F.sequence(F.lit(1).cast("bigint"), "rank")).alias("rank"), F.col("key").alias("chat_key"),
        "chat", F.timestamp_millis("ts").alias("chat_ts"))
    return (passing.join(ranked, [*who, "rank"])
            .select("chat_key", "chat", "chat_ts", "gift_key", "amount", "gift_ts"))
