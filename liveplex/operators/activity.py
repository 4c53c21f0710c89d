"""Reports over chat and gift events: broadcasts, viewers, gifts and delivery.

Everything is an aggregate with partial (map-side) combining, a window over a
bounded partition (one viewer in one broadcast), or a top-k that Spark plans
as a partial group limit before the shuffle. Counting distinct viewers of a
hot broadcast is planned as a two-level aggregate, so no single task sees
all of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveplex.functions.keys import local_wall_time
from liveplex.operators.runs import hour_chunk, next_candidate, number_runs
from liveplex.sources.logs import CHAT_FIELDS, classify_chat

BROADCAST = ["bj_id", "b_start_time"]


def broadcast_summary(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """Per broadcast: chat lines and chatters, gifts, gifters and balloons, chat span."""
    c = (chats.groupBy(*BROADCAST)
         .agg(F.count(F.lit(1)).alias("n_chat_lines"),
              F.count_distinct("user_id").alias("n_chatters"),
              F.min("chat_now").alias("first_chat"),
              F.max("chat_now").alias("last_chat")))
    g = (gifts.groupBy(*BROADCAST)
         .agg(F.count(F.lit(1)).alias("n_gifts"),
              F.count_distinct("user_id").alias("n_gifters"),
              F.sum(F.col("balloon_num").cast("bigint")).alias("balloons")))
    zero = F.lit(0).cast("bigint")
    return (c.join(g, BROADCAST, "full")
            .select(*BROADCAST,
                    F.coalesce("n_chat_lines", zero).alias("n_chat_lines"),
                    F.coalesce("n_chatters", zero).alias("n_chatters"),
                    F.coalesce("n_gifts", zero).alias("n_gifts"),
                    F.coalesce("n_gifters", zero).alias("n_gifters"),
                    F.coalesce("balloons", zero).alias("balloons"),
                    "first_chat", "last_chat"))


def top_gift_senders(gifts: DataFrame, k: int = 10) -> DataFrame:
    """Per broadcast, the ``k`` senders with most balloons (ties by user id)."""
    per_sender = (gifts.groupBy(*BROADCAST, "user_id")
                  .agg(F.sum(F.col("balloon_num").cast("bigint")).alias("balloons")))
    w = Window.partitionBy(*BROADCAST).orderBy(F.col("balloons").desc(), F.col("user_id"))
    return (per_sender.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*BROADCAST, F.col("rank").cast("int").alias("rank"), "user_id", "balloons"))


def daily_broadcaster_gifts(gifts: DataFrame) -> DataFrame:
    """Gifts, balloons and distinct senders per broadcaster and UTC day."""
    return (gifts.groupBy("bj_id", F.to_date(local_wall_time("now_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_gifts"),
                 F.sum(F.col("balloon_num").cast("bigint")).alias("balloons"),
                 F.count_distinct("user_id").alias("n_senders")))


def peak_chat_minute(chats: DataFrame) -> DataFrame:
    """Per broadcast, the minute with most chat lines (earliest on a tie)."""
    minute = (F.col("chat_now") - F.pmod(F.col("chat_now"), F.lit(60000))).alias("minute_start")
    per_minute = chats.groupBy(*BROADCAST, minute).agg(F.count(F.lit(1)).alias("n_lines"))
    best = F.max(F.struct(F.col("n_lines"), (-F.col("minute_start")).alias("neg_minute")))
    return (per_minute.groupBy(*BROADCAST).agg(best.alias("b"))
            .select(*BROADCAST, (-F.col("b.neg_minute")).alias("minute_start"),
                    F.col("b.n_lines").alias("n_lines")))


def gift_conversion(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """Per broadcast with chat: chatters, those who also gifted there, and the share."""
    chatters = chats.select(*BROADCAST, "user_id").distinct()
    gifters = gifts.select(*BROADCAST, "user_id").distinct().withColumn("gifted", F.lit(1))
    return (chatters.join(gifters, BROADCAST + ["user_id"], "left")
            .groupBy(*BROADCAST)
            .agg(F.count(F.lit(1)).alias("n_chatters"),
                 F.count("gifted").alias("n_gifting"))
            .withColumn("share", F.col("n_gifting").cast("double") / F.col("n_chatters")))


def gift_reply_delay(chats: DataFrame, gifts: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """For every gift, the sender's next chat line in the broadcast and the delay.

    Gifts and chats of one viewer in one broadcast are merged into one
    timeline ordered by (time, gifts before chats, file, line); a gift's reply
    is the nearest later chat. The search runs per time chunk with a running
    window and falls back to the first chat of a later chunk, so a very busy
    viewer never sits in one task.
    """
    who = BROADCAST + ["user_id"]
    g = gifts.select(*who, F.col("now_time").alias("t"), F.lit(0).alias("kind"),
                     "file_name", "line_no", F.lit(None).cast("string").alias("text"))
    c = chats.select(*who, F.col("chat_now").alias("t"), F.lit(1).alias("kind"),
                     "file_name", "line_no", F.col("chat_text").alias("text"))
    timeline = next_candidate(g.unionByName(c), who, order=["t", "kind", "file_name", "line_no"],
                              chunk=hour_chunk("t", chunk_ms),
                              candidate=F.col("kind") == 1, out="reply")
    return (timeline
            .where(F.col("kind") == 0)
            .select("file_name", "line_no",
                    F.col("reply.text").alias("reply_text"),
                    (F.col("reply.t") - F.col("t")).alias("delay_ms")))


def viewer_loyalty(chats: DataFrame) -> DataFrame:
    """Per viewer: lines, broadcasters chatted with, and the favourite broadcaster."""
    per_bj = chats.groupBy("user_id", "bj_id").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("bj_id").alias("bj")))
    return (per_bj.groupBy("user_id")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_broadcasters"),
                 top.alias("t"))
            .select("user_id", "n_lines", "n_broadcasters",
                    F.col("t.bj").alias("top_bj_id"), (-F.col("t.neg")).alias("top_lines")))


def viewer_chat_sessions(chats: DataFrame, gap_ms: int = 600_000,
                         chunk_ms: int = 3_600_000) -> DataFrame:
    """Split each viewer's chatting in each broadcast into sessions.

    A session ends when the next line comes more than ``gap_ms`` later.
    """
    who = BROADCAST + ["user_id"]
    numbered = number_runs(
        chats.select(*who, "chat_now", "file_name", "line_no"), who,
        order=["chat_now", "file_name", "line_no"],
        chunk=hour_chunk("chat_now", chunk_ms),
        starts_run=lambda prev, cur: (cur["chat_now"] - prev["chat_now"]) > gap_ms,
        out="session_no")
    return (numbered.groupBy(*who, "session_no")
            .agg(F.min("chat_now").alias("first_ms"), F.max("chat_now").alias("last_ms"),
                 F.count(F.lit(1)).alias("n_lines")))


def nick_spans(chats: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Each viewer's nickname history as maximal runs of one nickname.

    Lines are ordered by (chat_now, file_name, line_no) across broadcasts, so
    a change A, B, A gives three spans.
    """
    numbered = number_runs(
        chats.select("user_id", "user_nick", "chat_now", "file_name", "line_no"), ["user_id"],
        order=["chat_now", "file_name", "line_no"],
        chunk=hour_chunk("chat_now", chunk_ms),
        starts_run=lambda prev, cur: prev["user_nick"] != cur["user_nick"],
        out="span_no")
    return (numbered.groupBy("user_id", "span_no")
            .agg(F.first("user_nick").alias("user_nick"),
                 F.min("chat_now").alias("first_ms"), F.max("chat_now").alias("last_ms"),
                 F.count(F.lit(1)).alias("n_lines"))
            .select("user_id", "span_no", "user_nick", "first_ms", "last_ms", "n_lines"))


def file_hour(file_name_col: str = "file_name"):
    """Hours since the epoch of the ``YYYYMMDDHH`` stamp in a log file name (UTC)."""
    stamp = F.regexp_extract(F.col(file_name_col), r"_([0-9]{10})\.[^/]*$", 1)
    day = F.unix_date(F.to_date(F.substring(stamp, 1, 8), "yyyyMMdd"))
    return F.when(stamp != "", day.cast("bigint") * 24 + F.substring(stamp, 9, 2).cast("bigint"))


def late_lines(chats: DataFrame) -> DataFrame:
    """Valid chat lines filed under a later hour than their own time, and how late."""
    late = file_hour() - F.floor(F.col("chat_now") / F.lit(3_600_000))
    return (chats.select("file_name", "line_no", "chat_now", late.cast("int").alias("late_hours"))
            .where(F.col("late_hours") >= 1))


def chat_line_dedup(raw: DataFrame) -> DataFrame:
    """Valid chat lines, each delivery once, kept at its first delivery with its copy count.

    Two lines are the same delivery when all log fields are equal as text
    (NULL equal to NULL). One scan and one exchange: lines are grouped on all
    fields, after copies within a task have been merged. The fields that aren't
    returned take part as one SHA-256 digest, so their text isn't moved.
    """
    kept = ["bj_id", "user_id", "user_nick", "chat_text"]
    # Each with its length, so that no two lists of values give the same text.
    others = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-"))
              for f in CHAT_FIELDS if f not in kept]
    valid = (classify_chat(raw.withColumn("_others", F.unhex(F.sha2(F.concat(*others), 256))))
             .where(F.col("reason").isNull()))
    # Equal digests mean equal texts of the two times, hence equal numbers.
    first = F.min(F.struct("file_name", "line_no"))
    return (valid.groupBy(*kept, "b_start_time", "chat_now", "_others")
            .agg(first.alias("f"), F.count(F.lit(1)).cast("int").alias("copies"))
            .select("f.file_name", "f.line_no", "bj_id", "b_start_time", "user_id", "user_nick",
                    "chat_text", "chat_now", "copies"))


def field_value_counts(raw: DataFrame, fields: list[str] = CHAT_FIELDS) -> DataFrame:
    """How often each field value occurs anywhere in the raw log (all lines)."""
    return (raw.select(F.explode(F.array(*[F.col(f) for f in fields])).alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("n")))


def first_gift_delay(chats: DataFrame, gifts: DataFrame) -> DataFrame:
    """Per broadcast and viewer who both chatted and gifted: first chat, first gift, delay.

    The delay is negative when the first gift came before the first chat line.
    """
    who = BROADCAST + ["user_id"]
    c = chats.groupBy(*who).agg(F.min("chat_now").alias("first_chat"))
    g = gifts.groupBy(*who).agg(F.min("now_time").alias("first_gift"))
    return (c.join(g, who)
            .withColumn("delay_ms", F.col("first_gift") - F.col("first_chat")))


def nick_changes_per_broadcast(chats: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Per broadcast: viewers who changed nickname during it, and how many changes.

    A change is a line whose nickname differs from the same viewer's previous
    line in the broadcast (order: chat_now, file_name, line_no), so A, B, A
    counts two changes.
    """
    who = BROADCAST + ["user_id"]
    runs = number_runs(
        chats.select(*who, "user_nick", "chat_now", "file_name", "line_no"), who,
        order=["chat_now", "file_name", "line_no"],
        chunk=hour_chunk("chat_now", chunk_ms),
        starts_run=lambda prev, cur: prev["user_nick"] != cur["user_nick"], out="run_no")
    per_viewer = runs.groupBy(*who).agg((F.max("run_no") - 1).alias("changes"))
    return (per_viewer.groupBy(*BROADCAST)
            .agg(F.count(F.when(F.col("changes") > 0, True)).alias("n_changers"),
                 F.sum(F.col("changes").cast("bigint")).alias("n_changes"),
                 F.count(F.lit(1)).alias("n_chatters")))


def gift_bursts(gifts: DataFrame, factor: float = 3.0) -> DataFrame:
    """Minutes of a broadcast whose balloon total is at least ``factor`` times its median minute.

    The median is over the broadcast's minutes that had gifts (exact, linear
    interpolation); a broadcast has at most a few hundred such minutes, so the
    per-broadcast median is a small aggregate.
    """
    minute = (F.col("now_time") - F.pmod(F.col("now_time"), F.lit(60000))).alias("minute_start")
    per_minute = (gifts.groupBy(*BROADCAST, minute)
                  .agg(F.sum(F.col("balloon_num").cast("bigint")).alias("balloons")))
    medians = per_minute.groupBy(*BROADCAST).agg(
        F.percentile(F.col("balloons"), F.lit(0.5)).alias("median_minute"))
    return (per_minute.join(medians, BROADCAST)
            .where(F.col("balloons") >= F.lit(factor) * F.col("median_minute"))
            .select(*BROADCAST, "minute_start", "balloons", "median_minute"))


def viewer_return_rate(chats: DataFrame) -> DataFrame:
    """Per broadcast: its chatters, how many chat again in the broadcaster's next broadcast.

    Broadcasts of a broadcaster are ordered by start; the last one has no next
    broadcast and a NULL share. Chatters are joined to the next broadcast's
    chatters on (broadcaster, viewer, next start), an equi-join.
    """
    chatters = chats.select(*BROADCAST, "user_id").distinct()
    starts = chats.select(*BROADCAST).distinct()
    following = starts.withColumn("next_start", F.lead("b_start_time").over(
        Window.partitionBy("bj_id").orderBy("b_start_time")))
    later = chatters.select("bj_id", F.col("b_start_time").alias("next_start"), "user_id",
                            F.lit(1).alias("returned"))
    return (chatters.join(following, BROADCAST)
            .join(later, ["bj_id", "next_start", "user_id"], "left")
            .groupBy(*BROADCAST, "next_start")
            .agg(F.count(F.lit(1)).alias("n_chatters"), F.count("returned").alias("n_returning"))
            .withColumn("share", F.when(F.col("next_start").isNotNull(),
                                        F.col("n_returning").cast("double") / F.col("n_chatters")))
            .select(*BROADCAST, "next_start", "n_chatters", "n_returning", "share"))
