"""Nickname index and nickname lookups.

The nickname index has one row per (viewer, nickname, broadcast) with the
first and last time the nickname was used there. Lookups answer "what did
this nickname say?" as joins: index hits for the asked nicknames are joined
to the chat cells of the same viewer and broadcast, with an optional time
bound. Every step is a join or an aggregate, so any number of asked
nicknames is answered in one distributed plan.
"""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from liveplex.operators.cells import chat_cells

INDEX_KEY = ["userId", "userNick", "bStartTime"]
NICK_INDEX_COLUMNS = ["id", "userId", "userNick", "bStartTime",
                      "nickChangeStartTime", "nickChangeEndTime"]


def index_id(*cols: str):
    """A stable unique document id: SHA-256 of the JSON of the index key.

    JSON encoding is injective, so distinct keys give distinct ids, and the
    id depends on nothing but the key, so reruns and merges never change it.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def nick_index(events: DataFrame) -> DataFrame:
    """Who used which nickname in which broadcast, from first to last message.

    A nickname used again after another one still forms one row spanning
    both uses (this is not sessionization; see :func:`nick_spans`).
    """
    return (events.groupBy(F.col("user_id").alias("userId"),
                           F.col("user_nick").alias("userNick"),
                           F.col("b_start_time").alias("bStartTime"))
            .agg(F.min("chat_now").alias("nickChangeStartTime"),
                 F.max("chat_now").alias("nickChangeEndTime"))
            .withColumn("id", index_id(*INDEX_KEY))
            .select(*NICK_INDEX_COLUMNS))


def gift_sender_index(gift_events: DataFrame) -> DataFrame:
    """Distinct (sender, nickname, broadcast) triples of gift lines, with a stable id."""
    return (gift_events.select(F.col("user_id").alias("userId"),
                               F.col("user_nick").alias("userNick"),
                               F.col("b_start_time").alias("bStartTime"))
            .distinct()
            .withColumn("id", index_id(*INDEX_KEY))
            .select("id", *INDEX_KEY))


def merge_nick_index(rows: DataFrame) -> DataFrame:
    """One row per viewer, nickname and broadcast from several spans; ids depend on these alone."""
    return (rows.groupBy("id", *INDEX_KEY)
            .agg(F.min("nickChangeStartTime").alias("nickChangeStartTime"),
                 F.max("nickChangeEndTime").alias("nickChangeEndTime"))
            .select(*NICK_INDEX_COLUMNS))


def nick_last_seen(events: DataFrame) -> DataFrame:
    """Last time each (viewer, nickname, broadcast) was seen in chat."""
    return (events.groupBy(F.col("user_id").alias("userId"),
                           F.col("user_nick").alias("userNick"),
                           F.col("b_start_time").alias("bStartTime"))
            .agg(F.max("chat_now").alias("changeTime")))


def asked_nicknames(queries: DataFrame) -> DataFrame:
    """Distinct asked nicknames, compared exactly (case, spaces, Unicode form)."""
    return queries.select(F.col("user_nick").alias("userNick")).where(
        F.col("userNick").isNotNull()).distinct()


def index_hits(index: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Index rows whose nickname was asked."""
    return index.join(nicknames, "userNick", "left_semi")


def index_lookup(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Index entries for every question (one row per question and hit)."""
    return (queries.select("query_id", F.col("user_nick").alias("userNick"))
            .join(index.drop("id"), "userNick")
            .select("query_id", "userId", "userNick", "bStartTime",
                    "nickChangeStartTime", "nickChangeEndTime"))


def purge_index(index: DataFrame, cutoff_ms: int) -> DataFrame:
    """Index rows of broadcasts that started at or after ``cutoff_ms``."""
    return index.where(F.col("bStartTime") >= F.lit(cutoff_ms))


def cells_of_hits(events: DataFrame, hits: DataFrame, buckets: int = 1,
                  tz: str = "UTC") -> DataFrame:
    """Chat cells of the viewers and broadcasts named by ``hits``.

    Lines are narrowed to the hit (viewer, broadcast) pairs before grouping
    into cells, so only the cells a lookup can touch are ever built.
    """
    pairs = hits.select(F.col("userId").alias("user_id"),
                        F.col("bStartTime").alias("b_start_time")).distinct()
    return chat_cells(events.join(pairs, ["user_id", "b_start_time"], "left_semi"),
                      buckets, tz)


def _hit_join(hits: DataFrame, cells: DataFrame, time_bound) -> DataFrame:
    cond = ((cells["qualifier"] == hits["userId"])
            & (cells["family"] == hits["bStartTime"].cast("string")))
    if time_bound is not None:
        cond = cond & time_bound(hits, cells)
    return hits.join(cells, cond)


def messages_by_nick(hits: DataFrame, cells: DataFrame) -> DataFrame:
    """Every chat cell of the hit viewers in the hit broadcasts, no time bound."""
    return (_hit_join(hits, cells, None)
            .select("userNick", "userId", "bStartTime", "key", "ts",
                    F.get(F.col("messages"), 0).alias("chatText")))


def _seconds(c):
    return F.floor(c / 1000)


def half_open_seconds(hits: DataFrame, cells: DataFrame):
    """Whole-second bounds, start included and end excluded."""
    sec = _seconds(cells["ts"])
    return ((sec >= _seconds(hits["nickChangeStartTime"]))
            & (sec < _seconds(hits["nickChangeEndTime"])))


def closed_millis(hits: DataFrame, cells: DataFrame):
    """Inclusive millisecond bounds."""
    return ((cells["ts"] >= hits["nickChangeStartTime"])
            & (cells["ts"] <= hits["nickChangeEndTime"]))


def messages_while_nick(hits: DataFrame, cells: DataFrame,
                        bounds: str = "half_open_seconds",
                        messages: str = "first") -> DataFrame:
    """Each hit's messages in its broadcast while the nickname was in use.

    ``bounds="half_open_seconds"`` truncates the span to whole seconds and
    excludes the last one (a nickname used within one second finds nothing);
    ``"closed"`` uses inclusive milliseconds. ``messages="first"`` gives each
    cell's first message, ``"all"`` one row per message with its position.
    """
    bound = {"half_open_seconds": half_open_seconds, "closed": closed_millis}[bounds]
    joined = _hit_join(hits, cells, bound)
    if messages == "first":
        return joined.select("userNick", "userId", "bStartTime", "key", "ts",
                             F.get(F.col("messages"), 0).alias("chatText"))
    if messages == "all":
        return joined.select("userNick", "userId", "bStartTime", "key", "ts",
                             F.posexplode("messages").alias("position", "chatText")
                             ).withColumn("position", F.col("position").cast("int"))
    raise ValueError("messages must be 'first' or 'all'")


def nick_transcripts(hits: DataFrame, cells: DataFrame) -> DataFrame:
    """One line per hit: first messages of the matching cells in (ts, key) order.

    Joined by ``", "``; a hit with no matching cell gives the empty string.
    """
    matches = (_hit_join(hits, cells, half_open_seconds)
               .select("userNick", "userId", "bStartTime", "ts", "key",
                       F.get(F.col("messages"), 0).alias("chat")))
    lines = (matches.groupBy("userNick", "userId", "bStartTime")
             .agg(F.sort_array(F.collect_list(F.struct("ts", "key", "chat"))).alias("m"))
             .select("userNick", "userId", "bStartTime",
                     F.array_join(F.transform("m", lambda x: x["chat"]), ", ").alias("transcript")))
    return (hits.select("userNick", "userId", "bStartTime",
                        "nickChangeStartTime", "nickChangeEndTime")
            .join(lines, ["userNick", "userId", "bStartTime"], "left")
            .withColumn("transcript", F.coalesce("transcript", F.lit(""))))


def nick_first_messages(by_nick: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` messages per nickname by (userId, key, bStartTime)."""
    w = Window.partitionBy("userNick").orderBy("userId", "key", "bStartTime")
    return (by_nick.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("userNick", F.col("rank").cast("int").alias("rank"), "userId",
                    "bStartTime", "key", "chatText"))


def nick_query_results(queries: DataFrame, hits: DataFrame, while_nick: DataFrame) -> DataFrame:
    """Per question: viewers and broadcasts that used the nickname, and messages sent."""
    hit_counts = (hits.groupBy("userNick")
                  .agg(F.count_distinct("userId").alias("n_users"),
                       F.count(F.lit(1)).alias("n_broadcasts")))
    msg_counts = while_nick.groupBy("userNick").agg(F.count(F.lit(1)).alias("n_messages"))
    return (queries.select("query_id", F.col("user_nick").alias("userNick"))
            .join(hit_counts, "userNick", "left")
            .join(msg_counts, "userNick", "left")
            .select("query_id", F.col("userNick").alias("user_nick"),
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
                    F.coalesce("n_broadcasts", F.lit(0)).cast("bigint").alias("n_broadcasts"),
                    F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages")))


def shared_nicknames(events: DataFrame) -> DataFrame:
    """Exact nicknames used by at least two viewers, with when they were seen."""
    return (events.groupBy(F.col("user_nick"))
            .agg(F.count_distinct("user_id").alias("n_users"),
                 F.min("chat_now").alias("first_ms"),
                 F.max("chat_now").alias("last_ms"))
            .where(F.col("n_users") >= 2))


@F.pandas_udf(StringType())
def nick_look(nicks: pd.Series) -> pd.Series:
    """How nicknames look: composed (NFC), in lower case, without outer white space."""
    return nicks.map(lambda nick: normalize("NFC", nick).lower().strip())


# Keeps Spark from testing looks for nulls on every chat line, before nicknames are made distinct.
nick_look = nick_look.asNondeterministic()


def lookalike_nicknames(events: DataFrame) -> DataFrame:
    """Viewers under nicknames that look the same but are written in several ways.

    One row per nickname and viewer of a look that has at least two spellings and
    two viewers, with first and last use. Looks are computed once per distinct
    nickname. Two different values exist where the smallest isn't the largest, so
    no set of viewers is ever gathered.
    """
    used = (events.groupBy("user_nick", "user_id")
            .agg(F.min("chat_now").alias("first_ms"), F.max("chat_now").alias("last_ms")))
    looks = events.select("user_nick").distinct().withColumn("look", nick_look("user_nick"))
    used = used.join(looks, "user_nick")
    several = used.groupBy("look").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("user_nick", "user_id")
                                         for f in (F.min, F.max)))
    several = several.where("min_user_nick < max_user_nick AND min_user_id < max_user_id")
    return (used.join(several.select("look"), "look", "left_semi")
            .select("look", "user_nick", "user_id", "first_ms", "last_ms"))


# ---------------------------------------------------------------------------
# Lookups straight from chat lines
# ---------------------------------------------------------------------------

HIT_COLUMNS = ["userNick", "userId", "bStartTime", "nickChangeStartTime", "nickChangeEndTime"]


def hit_lines(events: DataFrame, hits: DataFrame, bounds: str | None = None) -> DataFrame:
    """Chat lines of each hit's viewer in the hit's broadcast, tagged with the hit.

    A cell is all lines of one (broadcaster, broadcast, viewer, millisecond),
    and its time is the lines' ``chat_now``, so a time bound on cells can be
    applied to lines before they are grouped. The hits side is small and is
    broadcast when its measured size allows.
    """
    h = hits.select(*HIT_COLUMNS)
    joined = events.join(h, (events["user_id"] == h["userId"])
                         & (events["b_start_time"] == h["bStartTime"]))
    sec = F.floor(F.col("chat_now") / 1000)
    if bounds == "half_open_seconds":
        joined = joined.where((sec >= F.floor(F.col("nickChangeStartTime") / 1000))
                              & (sec < F.floor(F.col("nickChangeEndTime") / 1000)))
    elif bounds == "closed":
        joined = joined.where((F.col("chat_now") >= F.col("nickChangeStartTime"))
                              & (F.col("chat_now") <= F.col("nickChangeEndTime")))
    elif bounds is not None:
        raise ValueError("bounds must be None, 'half_open_seconds' or 'closed'")
    return joined


def hit_messages(events: DataFrame, hits: DataFrame, bounds: str | None = "half_open_seconds",
                 messages: str = "first", buckets: int = 1, tz: str = "UTC") -> DataFrame:
    """Per (hit, matching cell): the cell key and time and its first or every message.

    Equal to :func:`messages_while_nick` (or :func:`messages_by_nick` with
    ``bounds=None``) over the cells of ``events``, but only the lines of hit
    viewers in hit broadcasts inside the bound are ever grouped.
    """
    from liveplex.functions.keys import key_time, row_key, salt_bucket

    lines = hit_lines(events, hits, bounds)
    group = ["userNick", "userId", "bStartTime", "bj_id", "chat_now"]
    order = F.struct("file_name", "line_no")
    if messages == "first":
        cells = lines.groupBy(*group).agg(F.min_by("chat_text", order).alias("chatText"))
    elif messages == "all":
        cells = lines.groupBy(*group).agg(F.sort_array(F.collect_list(
            F.struct("file_name", "line_no", "chat_text"))).alias("m"))
    else:
        raise ValueError("messages must be 'first' or 'all'")
    family = F.col("bStartTime").cast("string")
    key = row_key(salt_bucket(F.col("bj_id"), family, buckets), F.col("bj_id"),
                  key_time(F.col("chat_now"), tz))
    cells = cells.withColumn("key", key).withColumn("ts", F.col("chat_now"))
    if messages == "first":
        return cells.select("userNick", "userId", "bStartTime", "key", "ts", "chatText")
    return (cells.select("userNick", "userId", "bStartTime", "key", "ts",
                         F.posexplode(F.transform("m", lambda x: x["chat_text"]))
                         .alias("position", "chatText"))
            .withColumn("position", F.col("position").cast("int")))


def transcripts_from(hits: DataFrame, matches: DataFrame) -> DataFrame:
    """One line per hit from its (key, ts, chatText) matches, in (ts, key) order."""
    lines = (matches.groupBy("userNick", "userId", "bStartTime")
             .agg(F.sort_array(F.collect_list(F.struct("ts", "key", "chatText"))).alias("m"))
             .select("userNick", "userId", "bStartTime",
                     F.array_join(F.transform("m", lambda x: x["chatText"]), ", ").alias("transcript")))
    return (hits.select(*HIT_COLUMNS)
            .join(lines, ["userNick", "userId", "bStartTime"], "left")
            .withColumn("transcript", F.coalesce("transcript", F.lit(""))))


def first_by_user(messages: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows by (userId, key) over all messages: a distributed top-k."""
    return messages.orderBy("userId", "key").limit(k)


def gift_cells_of_senders(gift_cells: DataFrame, senders: DataFrame) -> DataFrame:
    """Gift cells of the sender index rows' viewers in their broadcasts."""
    s = senders.select("userNick", "userId", "bStartTime")
    cond = ((gift_cells["qualifier"] == s["userId"])
            & (gift_cells["family"] == s["bStartTime"].cast("string")))
    return s.join(gift_cells, cond).select("userNick", "userId", "bStartTime", "key", "ts",
                                           F.col("amount").alias("balloonNum"))


def gift_transcripts(gift_events: DataFrame, nicknames: DataFrame) -> DataFrame:
    """One line per asked nickname, viewer and broadcast: the gifts sent under it, in time order."""
    asked = gift_events.join(nicknames.withColumnRenamed("userNick", "user_nick"), "user_nick", "left_semi")
    gifts = F.sort_array(F.collect_list(F.struct("now_time", "file_name", "line_no", "balloon_num")))
    return (asked.groupBy(F.col("user_nick").alias("userNick"), F.col("user_id").alias("userId"),
                          F.col("b_start_time").alias("bStartTime")).agg(gifts.alias("gifts"))
            .select("userNick", "userId", "bStartTime",
                    F.array_join(F.transform("gifts", lambda g: g["balloon_num"].cast("string")), ", ")
                    .alias("transcript")))
