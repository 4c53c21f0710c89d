"""Audience of broadcasts over time, from the viewer counts that every log line carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveplex.operators.runs import hour_chunk, next_candidate
from liveplex.sources.logs import parse_integer

BROADCAST = ["bj_id", "b_start_time"]


def viewer_readings(chat_log: DataFrame, gift_log: DataFrame) -> DataFrame:
    """Readings of ``viewers`` at ``time``, from all lines whose start, time and count are integers.

    Several readings of a broadcast in one millisecond count as the largest.
    """
    def readings(log: DataFrame, time: str) -> DataFrame:
        numbers = {"b_start_time": "b_start_time", "time": time, "viewers": "total_viewer"}
        parsed = log.select("bj_id", *(parse_integer(F.col(c)).alias(name) for name, c in numbers.items()))
        return parsed.where(" AND ".join(f"{name} IS NOT NULL" for name in numbers))

    return (readings(chat_log, "chat_now").unionByName(readings(gift_log, "now_time"))
            .groupBy(*BROADCAST, "time").agg(F.max("viewers").alias("viewers")))


def watch_time(readings: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Per broadcast: peak viewers and when, hours watched and average viewers.

    A reading holds until the broadcast's next one and the last holds for no
    time. The next reading is searched per time chunk, so a long or busy
    broadcast is spread over tasks. Products are summed as doubles, which are exact
    up to 9e15 viewer-milliseconds.
    """
    steps = next_candidate(readings, BROADCAST, ["time"], hour_chunk("time", chunk_ms))
    held = F.coalesce(F.col("next.time").cast("double") - F.col("time").cast("double"), F.lit(0.0))
    # The complement turns the order of times round, so the largest pair has the earliest time.
    peak = F.max(F.struct("viewers", F.bitwise_not("time").alias("turned")))
    return (steps.withColumn("held", held).groupBy(*BROADCAST)
            .agg(peak.alias("peak"), F.sum(F.col("viewers").cast("double") * F.col("held")).alias("area"),
                 F.sum("held").alias("length"))
            .select(*BROADCAST, F.col("peak.viewers").alias("peak_viewers"),
                    F.bitwise_not("peak.turned").alias("peak_at"), (F.col("area") / 3_600_000).alias("viewer_hours"),
                    F.when(F.col("length") > 0, F.col("area") / F.col("length")).alias("mean_viewers")))


def audience_flow(chats: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """How often chatters went from one broadcaster straight to another, and how many did.

    ``share`` is the part of all moves away from ``from_bj_id``. A viewer's next
    line is searched per time chunk, so a very busy viewer is spread over tasks.
    """
    lines = chats.select("user_id", "chat_now", "bj_id").distinct()
    steps = next_candidate(lines, ["user_id"], ["chat_now", "bj_id"], hour_chunk("chat_now", chunk_ms))
    moves = (steps.select("user_id", F.col("bj_id").alias("from_bj_id"), F.col("next.bj_id").alias("to_bj_id"))
             .where("from_bj_id != to_bj_id"))
    pairs = (moves.groupBy("from_bj_id", "to_bj_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("from_bj_id", "to_bj_id").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_viewers")))
    away = F.sum("n_moves").over(Window.partitionBy("from_bj_id"))
    return pairs.withColumn("share", F.col("n_moves") / away)
