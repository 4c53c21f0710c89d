"""SQL views over cell tables: map-typed family views and single-column views.

A family view has one row per (family, key) with a qualifier -> value map,
the shape of a wide-column row. A column view is one viewer's column in one
broadcast. Filters on family, qualifier and time are applied to the long cell
table before any map is built, so they reach the Parquet scan (partition
pruning on ``family``, pushed filters on ``qualifier`` and ``ts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveplex.functions.payloads import pack_amount


def _first():
    """The first message of a chat cell."""
    return F.get(F.col("messages"), 0)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary SQL view, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df


def chat_family_view(chat_cells: DataFrame) -> DataFrame:
    """One row per (family, key): viewer -> first message, and the row time."""
    return (chat_cells.groupBy("family", "key")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.col("qualifier"), _first().alias("chat"))))).alias("chat"),
                F.max("ts").alias("ts_ms"))
            .select("family", "key", "chat", F.timestamp_millis("ts_ms").alias("ts")))


def gift_family_view(gift_cells: DataFrame) -> DataFrame:
    """One row per (family, key): viewer -> amount, and the row time."""
    return (gift_cells.groupBy("family", "key")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("qualifier", "amount")))).alias("star"),
                F.max("ts").alias("ts_ms"))
            .select("family", "key", "star", F.timestamp_millis("ts_ms").alias("ts")))


def flatten_family_view(view: DataFrame, value: str = "chat") -> DataFrame:
    """Map-typed rows back to one record per cell (ts as epoch ms)."""
    return view.select("family", "key", F.explode(value).alias("qualifier", value),
                       F.unix_millis("ts").alias("ts"))


def viewer_cells(cells: DataFrame, family: str, viewer: str) -> DataFrame:
    """Cells of one viewer in one broadcast (pushed down to the scan)."""
    return cells.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(viewer)))


def column_view(chat_cells: DataFrame, family: str, viewer: str) -> DataFrame:
    """One viewer's chat column in one broadcast as (key, chat, ts timestamp)."""
    return viewer_cells(chat_cells, family, viewer).select(
        "key", _first().alias("chat"), F.timestamp_millis("ts").alias("ts"))


def between_seconds(chat_cells: DataFrame, family: str, viewer: str,
                    lo: int, hi: int) -> DataFrame:
    """A viewer's messages with ``lo <= floor(ts/1000) < hi``.

    Compared on raw milliseconds, which is equivalent for integers and keeps
    the bound a plain range filter the scan can use.
    """
    cells = viewer_cells(chat_cells, family, viewer).where(
        (F.col("ts") >= F.lit(lo * 1000)) & (F.col("ts") < F.lit(hi * 1000)))
    return cells.select("key", _first().alias("chat"), F.timestamp_millis("ts").alias("ts"))


def at_second(chat_cells: DataFrame, family: str, viewer: str, second: int) -> DataFrame:
    """A viewer's messages within one exact second."""
    return between_seconds(chat_cells, family, viewer, second, second + 1)


def named_viewer_columns(chat_cells: DataFrame, family: str, first: str,
                         second: str) -> DataFrame:
    """Per row key of a broadcast, two viewers' first messages side by side."""
    cells = chat_cells.where(F.col("family") == F.lit(family))
    return (cells.groupBy("key")
            .agg(F.max(F.when(F.col("qualifier") == F.lit(first), _first())).alias("first_viewer"),
                 F.max(F.when(F.col("qualifier") == F.lit(second), _first())).alias("second_viewer")))


def row_viewer_lists(gift_cells: DataFrame) -> DataFrame:
    """Per gift row: the sorted, comma-joined ids of its senders and their number."""
    return (gift_cells.groupBy("family", "key")
            .agg(F.max("ts").alias("ts_ms"),
                 F.array_sort(F.collect_set("qualifier")).alias("ids"))
            .select("family", "key", F.timestamp_millis("ts_ms").alias("ts"),
                    F.concat_ws(",", "ids").alias("user_ids"),
                    F.size("ids").alias("n_users")))


def activity_types(gift_cells: DataFrame, chat_cells: DataFrame, family: str,
                   viewer: str) -> DataFrame:
    """A viewer's gift rows tagged 'star' and chat rows tagged 'chat'."""
    stars = viewer_cells(gift_cells, family, viewer).select(
        F.lit("star").alias("type"), "key", F.timestamp_millis("ts").alias("ts"))
    talk = viewer_cells(chat_cells, family, viewer).select(
        F.lit("chat").alias("type"), "key", F.timestamp_millis("ts").alias("ts"))
    return stars.unionByName(talk)


def payload_union(gift_cells: DataFrame, chat_cells: DataFrame, family: str,
                  viewer: str) -> DataFrame:
    """A viewer's raw payloads as bytes: 4-byte amounts and UTF-8 chat texts."""
    stars = viewer_cells(gift_cells, family, viewer).select(
        F.lit("star").alias("source"), "key", pack_amount(F.col("amount")).alias("payload"))
    talk = viewer_cells(chat_cells, family, viewer).select(
        F.lit("chat").alias("source"), "key", F.encode(_first(), "UTF-8").alias("payload"))
    return stars.unionByName(talk)


def gift_snapshot(gift_cells: DataFrame, family: str, viewer: str) -> DataFrame:
    """A viewer's gift column as raw 4-byte payloads (key, star, ts)."""
    return viewer_cells(gift_cells, family, viewer).select(
        "key", pack_amount(F.col("amount")).alias("star"), F.timestamp_millis("ts").alias("ts"))


def next_message(chat_cells: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Each cell with the same viewer's next message in the broadcast, by (ts, key).

    Windows run per viewer, broadcast and time chunk, so one very busy viewer
    is spread over many tasks (see :func:`liveplex.operators.runs.next_candidate`).
    """
    from liveplex.operators.runs import hour_chunk, next_candidate

    cells = chat_cells.select("family", "qualifier", "key", "ts", _first().alias("chat"))
    nxt = next_candidate(cells, ["family", "qualifier"], order=["ts", "key"],
                         chunk=hour_chunk("ts", chunk_ms), out="n")
    return nxt.select("family", "qualifier", "key", "ts", "chat",
                      F.col("n.chat").alias("next_chat"), F.col("n.ts").alias("next_ts"))


def first_cell_per_row(chat_cells: DataFrame) -> DataFrame:
    """Per row key, the cell with the smallest (family, qualifier) and its first message."""
    first = F.min(F.struct("family", "qualifier", _first().alias("chat")))
    return (chat_cells.groupBy("key").agg(first.alias("c"))
            .select("key", "c.family", "c.qualifier", "c.chat"))


def scan_head(chat_cells: DataFrame, family: str, viewer: str, n: int) -> DataFrame:
    """The first ``n`` cells of a viewer's column in key order, ranked from 1.

    Planned as a distributed top-n; the ranking window only sees ``n`` rows.
    """
    head = (viewer_cells(chat_cells, family, viewer)
            .select("key", _first().alias("chat")).orderBy("key").limit(n))
    return head.select(F.row_number().over(Window.orderBy("key")).cast("int").alias("rank"),
                       "key", "chat")


def preview(df: DataFrame, n: int) -> DataFrame:
    """A few rows for a quick look, in no particular order."""
    return df.limit(n)


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL over registered views with bound named parameters (never interpolated)."""
    return spark.sql(text, args=params or None)


def scan_family(cells: DataFrame, family: str) -> DataFrame:
    """All cells of one broadcast (prunes the other family folders)."""
    return cells.where(F.col("family") == F.lit(family))


def scan_columns(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cells matching any (family, qualifier) pair; no pairs, no cells."""
    return cells.join(pairs.select("family", "qualifier").distinct(), ["family", "qualifier"],
                      "left_semi")


def pick_qualifiers(view: DataFrame, names: list[str], map_col: str = "chat") -> DataFrame:
    """Map entries of a family view as named columns, NULL where a viewer is absent."""
    return view.select("family", "key", *[F.col(map_col).getItem(n).alias(n) for n in names])


def where_present(view: DataFrame, qualifier: str, map_col: str = "chat") -> DataFrame:
    """Rows of a family view where ``qualifier`` has a cell."""
    return view.where(F.map_contains_key(map_col, F.lit(qualifier)))


def viewer_list(view: DataFrame, map_col: str = "star") -> DataFrame:
    """The viewers of each family-view row, sorted and comma-joined, as ``user_ids``."""
    ids = F.array_sort(F.map_keys(map_col))
    return view.select("family", "key", "ts", F.concat_ws(",", ids).alias("user_ids"),
                       F.size(ids).alias("n_users"))
