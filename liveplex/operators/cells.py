"""Wide-column cells built from typed chat and gift events.

A cell is ``(key, family, qualifier) -> value`` with ``ts`` in epoch ms:
the row key is one millisecond of one broadcaster (salted, see
:mod:`liveplex.functions.keys`), the family is one broadcast (its start time
as decimal text) and the qualifier is one viewer. Cells are stored in long
format, so families and qualifiers are plain values and need no schema
evolution.

All grouping here is on the full cell key, which is fine-grained (a viewer in
one millisecond), so partial aggregation keeps shuffles small and no hot
broadcaster lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveplex.functions.keys import key_time, row_key, salt_bucket

CHAT_CELL_COLUMNS = ["key", "family", "qualifier", "ts", "n_messages", "messages"]
GIFT_CELL_COLUMNS = ["key", "family", "qualifier", "ts", "amount"]
CELL_ID = ["key", "family", "qualifier"]


def _keyed(df: DataFrame, time_col: str, buckets: int, tz: str) -> DataFrame:
    """Add ``family``, ``qualifier``, ``ts`` and the salted ``key``."""
    family = F.col("b_start_time").cast("string")
    return df.withColumns({
        "family": family,
        "qualifier": F.col("user_id"),
        "ts": F.col(time_col),
        "key": row_key(salt_bucket(F.col("bj_id"), family, buckets), F.col("bj_id"),
                       key_time(F.col(time_col), tz)),
    })


def chat_cells(events: DataFrame, buckets: int = 1, tz: str = "UTC",
               with_bj_id: bool = False, family: str | None = None,
               with_places: bool = False) -> DataFrame:
    """Group chat events into cells: one per (broadcast, viewer, millisecond).

    ``messages`` holds the chat texts in input order (``file_name``,
    ``line_no``); repeated deliveries stay as extra messages. ``family``
    replaces the per-broadcast family with one constant name (the salt still
    comes from the broadcast start); cells are then grouped without the
    broadcast, so one viewer's lines in one millisecond of a broadcaster share
    a cell across overlapping broadcasts. ``with_places`` adds each message's
    file and line, so that :func:`merge_chat_cells` can put later ones in order.
    """
    by = ["bj_id", "b_start_time", "user_id", "chat_now"]
    if family is not None:
        events = events.withColumn("b_start_time", F.min("b_start_time").over(
            Window.partitionBy("bj_id", "user_id", "chat_now")))
    grouped = (events.groupBy(*by)
               .agg(F.sort_array(F.collect_list(F.struct("file_name", "line_no", "chat_text")))
                    .alias("lines")))
    cells = _keyed(grouped, "chat_now", buckets, tz).withColumn(
        "messages", F.transform("lines", lambda x: x["chat_text"]))
    if family is not None:
        cells = cells.withColumn("family", F.lit(family))
    if with_places:
        cells = cells.withColumn("places", F.transform("lines", lambda x: F.struct(x["file_name"], x["line_no"])))
    cols = CHAT_CELL_COLUMNS + (["bj_id"] if with_bj_id else []) + (["places"] if with_places else [])
    return cells.withColumn("n_messages", F.size("messages")).select(*cols)


def merge_chat_cells(cells: DataFrame) -> DataFrame:
    """One row per cell from several parts of it, with all messages in input order."""
    lines = F.sort_array(F.flatten(F.collect_list(F.arrays_zip("places", "messages"))))
    return (cells.groupBy(*CELL_ID).agg(F.first("ts").alias("ts"), lines.alias("lines"))
            .select(*CELL_ID, "ts", F.size("lines").alias("n_messages"),
                    F.col("lines.messages").alias("messages"), F.col("lines.places").alias("places")))


def gift_cells(events: DataFrame, buckets: int = 1, tz: str = "UTC",
               on_conflict: str = "last", with_bj_id: bool = False,
               with_place: bool = False) -> DataFrame:
    """Group gift events into cells: one per (broadcast, viewer, millisecond).

    ``on_conflict="last"`` keeps the amount of the last line in input order,
    as a wide-column store does when a later put overwrites a cell;
    ``"sum"`` keeps the total of all gifts in the cell. ``with_place`` adds the
    file and line of the last gift, which :func:`merge_gift_cells` goes by.
    """
    order = F.struct("file_name", "line_no")
    if on_conflict == "last":
        amount = F.max_by("balloon_num", order)
    elif on_conflict == "sum":
        amount = F.sum(F.col("balloon_num").cast("bigint"))
    else:
        raise ValueError("on_conflict must be 'last' or 'sum'")
    grouped = (events.groupBy("bj_id", "b_start_time", "user_id", "now_time")
               .agg(amount.alias("amount"), *([F.max(order).alias("place")] if with_place else [])))
    cols = GIFT_CELL_COLUMNS + (["bj_id"] if with_bj_id else []) + (["place"] if with_place else [])
    return _keyed(grouped, "now_time", buckets, tz).select(*cols)


def merge_gift_cells(cells: DataFrame) -> DataFrame:
    """One row per cell from several parts of it: the last gift in input order stays."""
    return (cells.groupBy(*CELL_ID)
            .agg(F.first("ts").alias("ts"), F.max_by("amount", "place").alias("amount"), F.max("place").alias("place")))


def gift_cell_totals(events: DataFrame, buckets: int = 1, tz: str = "UTC") -> DataFrame:
    """Gift cells keeping the total and count of all gifts in each cell."""
    grouped = (events.groupBy("bj_id", "b_start_time", "user_id", "now_time")
               .agg(F.sum(F.col("balloon_num").cast("bigint")).alias("amount"),
                    F.count(F.lit(1)).cast("int").alias("n_gifts")))
    return _keyed(grouped, "now_time", buckets, tz).select(
        "key", "family", "qualifier", "ts", "amount", "n_gifts")


def gift_cell_conflicts(events: DataFrame, buckets: int = 1, tz: str = "UTC") -> DataFrame:
    """Gift cells that received several gifts: what last-wins keeps and the total."""
    grouped = (events.groupBy("bj_id", "b_start_time", "user_id", "now_time")
               .agg(F.count(F.lit(1)).cast("int").alias("n_gifts"),
                    F.max_by("balloon_num", F.struct("file_name", "line_no")).alias("kept"),
                    F.sum(F.col("balloon_num").cast("bigint")).alias("total"))
               .where(F.col("n_gifts") >= 2))
    return _keyed(grouped, "now_time", buckets, tz).select(
        "key", "family", "qualifier", "n_gifts", "kept", "total")


def first_message(cells: DataFrame) -> DataFrame:
    """Chat cells with their first message as ``chat``."""
    return cells.withColumn("chat", F.get(F.col("messages"), 0))


def concat_messages(cells: DataFrame) -> DataFrame:
    """Every chat cell's messages glued together with no separator."""
    return cells.select("key", "family", "qualifier",
                        F.array_join("messages", "").alias("text"))


def family_counts(cells: DataFrame) -> DataFrame:
    """Per family: distinct row keys, cells, distinct viewers and messages."""
    return (cells.groupBy("family")
            .agg(F.count_distinct("key").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_cells"),
                 F.count_distinct("qualifier").alias("n_viewers"),
                 F.sum(F.col("n_messages").cast("bigint")).alias("n_messages")))


def families(cells: DataFrame) -> DataFrame:
    """The distinct broadcasts (families) present in a cell table."""
    return cells.select("family").distinct()


def cluster_cells(cells: DataFrame, buckets: int) -> DataFrame:
    """Lay cells out for bulk loading: partition ``b`` holds salt bucket ``b``.

    Cells are sorted by (key, qualifier, family) inside each partition, so
    each partition is one contiguous, sorted key range of its bucket.
    """
    bucket = F.substring_index("key", "^", 1).cast("int")
    return (cells.withColumn("bucket", bucket)
            .repartitionById(buckets, "bucket")
            .sortWithinPartitions("key", "qualifier", "family"))


def bucket_layout_report(laid_out: DataFrame) -> DataFrame:
    """Per non-empty bucket of a clustered cell table: cells and key range."""
    return (laid_out.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.min("key").alias("first_key"),
                 F.max("key").alias("last_key")))


def resolve_cells(cells: DataFrame, order: str = "load_no", on_conflict: str = "last") -> DataFrame:
    """One value per cell id when several loads wrote the same cell.

    ``on_conflict="last"`` keeps the row with the greatest ``order`` (the
    latest load); ``"sum"`` adds the ``amount`` of every row.
    """
    others = [c for c in cells.columns if c not in CELL_ID and c != order]
    if on_conflict == "sum":
        return cells.groupBy(*CELL_ID).agg(F.max("ts").alias("ts"),
                                           F.sum("amount").alias("amount"))
    if on_conflict != "last":
        raise ValueError("on_conflict must be 'last' or 'sum'")
    latest = F.max_by(F.struct(*others), F.col(order)).alias("v")
    return cells.groupBy(*CELL_ID).agg(latest).select(*CELL_ID, *[F.col("v")[c].alias(c)
                                                                 for c in others])


def count_rows(cells: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """Number of cells, or of distinct row keys (what a scan of rows counts)."""
    n = F.count_distinct("key") if distinct_keys else F.count(F.lit(1))
    return cells.agg(n.alias("n"))
