"""A store of everything that is kept about chats and gifts, maintained as a whole.

The store is a folder with four tables: the cells of both logs and an index of
nicknames and of gift senders. Beside them it keeps the lines that could not be
parsed and the names of the files that were loaded. Cells remember which file
and line each message came from, so later lines find their place without the log.

Every change names the partitions it touches and is written aside first, for all
tables together. Only then are these partitions replaced. A journal tells which
changes are complete, and the next run finishes one that was stopped, so a change
takes effect once and in all tables. One job at a time may change a store.

Run as ``python -m liveplex.plans.store <job> --store ...``:

* ``rebuild``: drop what the store holds and load both logs
* ``update``: load the files that no earlier run has loaded
* ``replay``: repair unparsable chat lines and load them after all
* ``erase``: erase everything about some viewers
* ``audit``: find broadcasts whose stored cells lack lines of the log
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveplex.functions.keys import key_parts, key_text_ms
from liveplex.operators import cells as C
from liveplex.operators import nicknames as N
from liveplex.plans import tables as TB
from liveplex.plans.incremental import lines_of
from liveplex.plans.tables import epoch_day
from liveplex.session import ensure_checkpoint_dir
from liveplex.sources import logs as L

PLACE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])


@dataclass(frozen=True)
class Table:
    """Columns in storage order, the one that partitions them, and the one that names a viewer."""

    schema: T.StructType
    part: str
    viewer: str | None
    order: tuple[str, ...]


def _with(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, kind)])


def _index(*times: str) -> T.StructType:
    text, number = T.StringType(), T.LongType()
    return T.StructType([T.StructField(n, text) for n in ("id", "userId", "userNick")]
                        + [T.StructField(n, number) for n in ("bStartTime", *times, "start_day")])


# All tables are kept by the day on which a broadcast started. A folder for each broadcast
# would cost far more time than its rows, as most broadcasts are short.
TABLES = {
    "chat_cells": Table(_with(_with(TB.CHAT_CELL_SCHEMA, "places", T.ArrayType(PLACE)), "start_day", T.LongType()),
                        "start_day", "qualifier", ("start_day", "family", "key", "qualifier")),
    "gift_cells": Table(_with(_with(TB.GIFT_CELL_SCHEMA, "place", PLACE), "start_day", T.LongType()),
                        "start_day", "qualifier", ("start_day", "family", "key", "qualifier")),
    "nick_index": Table(_index("nickChangeStartTime", "nickChangeEndTime"), "start_day", "userId",
                        ("start_day", "userNick", "userId")),
    "gift_sender_index": Table(_index(), "start_day", "userId", ("start_day", "userNick", "userId")),
}
# What the store keeps for its own upkeep, by the run that wrote it.
FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("run", T.StringType())])
UPKEEP = {
    "chat_quarantine": Table(_with(_with(L.CHAT_LOG_SCHEMA, "reason", T.StringType()), "run", T.StringType()),
                             "run", "user_id", ("run", "file_name", "line_no")),
    "gift_quarantine": Table(_with(_with(L.GIFT_LOG_SCHEMA, "reason", T.StringType()), "run", T.StringType()),
                             "run", "user_id", ("run", "file_name", "line_no")),
    "chat_files": Table(FILES, "run", None, ("run", "file_name")),
    "gift_files": Table(FILES, "run", None, ("run", "file_name")),
}
ALL = TABLES | UPKEEP
JOURNAL = "change string, state string, tables array<string>"


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The rows at ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store with all columns it keeps; without rows if it was never written."""
    rows = _read(spark, f"{store}/{name}", ALL[name].schema)
    return spark.createDataFrame([], ALL[name].schema) if rows is None else rows


def _dealt(rows: DataFrame, *order: str) -> DataFrame:
    """Rows dealt out in ranges. Grouping them by all of ``order``, or more, then needs no other shuffle."""
    return rows.repartitionByRange(TB.write_parallelism(rows), *order)


def _write(rows: DataFrame, store: str, name: str, overwrite: str) -> None:
    """Write rows that are already dealt out, so that each task holds few partitions of the table."""
    table = ALL[name]
    (rows.select(*table.schema.names).sortWithinPartitions(*table.order)
     .write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy(table.part).parquet(f"{store}/{name}"))


def _at_once(step: Callable[..., None], items: Iterable) -> None:
    """Run independent Spark jobs side by side, as many small writes leave a cluster idle one by one."""
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(step, items))


def _clear(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Leave a Parquet folder without rows."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------
# Changes that reach all tables or none
# ---------------------------------------------------------------------------

def _note(spark: SparkSession, store: str, change: str, state: str, tables: list[str]) -> None:
    spark.createDataFrame([(change, state, tables)], JOURNAL).coalesce(1).write.mode("append").parquet(f"{store}/journal")


def stage(spark: SparkSession, store: str, parts: dict[str, tuple[DataFrame, DataFrame]]) -> str:
    """Write a change aside: for each table its new rows and the partitions that these replace.

    Rows come dealt out in ranges and are put in place as they lie, without another shuffle.
    """
    change = uuid4().hex

    def write(name: str) -> None:
        rows, touched = parts[name]
        touched.select(ALL[name].part).distinct().write.parquet(f"{store}/changes/{change}/{name}/touched")
        rows.select(*ALL[name].schema.names).write.parquet(f"{store}/changes/{change}/{name}/rows")

    _at_once(write, parts)
    _note(spark, store, change, "ready", list(parts))
    return change


def _apply(spark: SparkSession, store: str, change: str, tables: list[str]) -> None:
    """Put a staged change in place. Doing so again, after a stop, gives the same tables."""
    def replace(name: str) -> None:
        table, folder = ALL[name], f"{store}/changes/{change}/{name}"
        part = table.schema[table.part]
        rows = spark.read.schema(table.schema).parquet(f"{folder}/rows")
        touched = spark.read.schema(T.StructType([part])).parquet(f"{folder}/touched")
        _write(rows, store, name, "dynamic")
        # Partitions left without any row are not in the write above. Each is a folder of its own.
        inner = T.StructType([field for field in table.schema.fields if field != part])
        emptied = touched.join(rows.select(table.part).distinct(), table.part, "left_anti").toLocalIterator()
        _at_once(lambda row: _clear(spark, f"{store}/{name}/{table.part}={row[0]}", inner), emptied)

    _at_once(replace, tables)
    # No second copy of the rows may stay, or a later erasure would miss it.
    _at_once(lambda name: _clear(spark, f"{store}/changes/{change}/{name}/rows", ALL[name].schema), tables)
    _note(spark, store, change, "done", tables)


def finish_changes(spark: SparkSession, store: str) -> int:
    """Complete changes of runs that were stopped; returns how many there were."""
    journal = _read(spark, f"{store}/journal", JOURNAL)
    if journal is None:
        return 0
    done = journal.where("state = 'done'").select("change")
    open_changes = journal.where("state = 'ready'").join(done, "change", "left_anti").collect()
    for row in open_changes:
        _apply(spark, store, row["change"], row["tables"])
    return len(open_changes)


def replace_partitions(spark: SparkSession, store: str, parts: dict[str, tuple[DataFrame, DataFrame]]) -> None:
    """Stage a change and put it in place."""
    _apply(spark, store, stage(spark, store, parts), list(parts))


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------

def _settings(spark: SparkSession, store: str) -> tuple[int, str]:
    """Salt buckets and time zone of the store's keys."""
    found = _read(spark, f"{store}/settings", "buckets int, tz string")
    return tuple(found.first()) if found is not None else (1, "UTC")


def _chat_tables(events: DataFrame, buckets: int, tz: str, deal: bool = False) -> dict[str, DataFrame]:
    """Rows of both tables; with ``deal``, cells are dealt out by broadcast, ready to be written."""
    lines = _dealt(events, "b_start_time", "bj_id", "chat_now", "user_id") if deal else events
    return {"chat_cells": C.chat_cells(lines, buckets, tz, with_places=True).withColumn("start_day", epoch_day("family")),
            "nick_index": N.nick_index(events).withColumn("start_day", epoch_day("bStartTime"))}


def _gift_tables(events: DataFrame, buckets: int, tz: str, deal: bool = False) -> dict[str, DataFrame]:
    """As :func:`_chat_tables`, for gifts."""
    lines = _dealt(events, "b_start_time", "bj_id", "now_time", "user_id") if deal else events
    return {"gift_cells": C.gift_cells(lines, buckets, tz, with_place=True).withColumn("start_day", epoch_day("family")),
            "gift_sender_index": N.gift_sender_index(events).withColumn("start_day", epoch_day("bStartTime"))}


def _upkeep(chats: DataFrame, gifts: DataFrame, run: str) -> dict[str, DataFrame]:
    """Unparsable lines, as text, and the names of all files."""
    found = {}
    for kind, raw, classify in (("chat", chats, L.classify_chat), ("gift", gifts, L.classify_gifts)):
        # Classified beside its text, so that a repair sees the numbers as they were written.
        whole = raw.withColumn("text", F.struct(*raw.columns))
        found[f"{kind}_quarantine"] = (classify(whole).where(F.col("reason").isNotNull())
                                       .select("text.*", "reason", F.lit(run).alias("run")))
        found[f"{kind}_files"] = raw.select("file_name", F.lit(run).alias("run")).distinct()
    return found


def rebuild(spark: SparkSession, store: str, chats: DataFrame, gifts: DataFrame,
            buckets: int = 1, tz: str = "UTC") -> DataFrame:
    """Drop what the store holds and load both logs into it; returns its tables as :func:`contents`.

    A run that was stopped is repaired by running it again.
    """
    finish_changes(spark, store)
    (spark.createDataFrame([(buckets, tz)], "buckets int, tz string").coalesce(1)
     .write.mode("overwrite").parquet(f"{store}/settings"))
    cells = ("chat_cells", "gift_cells")
    new = (_chat_tables(L.chat_events(chats), buckets, tz, deal=True)
           | _gift_tables(L.gift_events(gifts), buckets, tz, deal=True) | _upkeep(chats, gifts, "first"))
    new = {name: rows if name in cells else _dealt(rows, *ALL[name].order) for name, rows in new.items()}
    _at_once(lambda name: _write(new[name], store, name, "static"), new)
    return contents(spark, store)


def contents(spark: SparkSession, store: str) -> DataFrame:
    """``table_name`` and ``n_rows`` of every table that the store holds."""
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for name, table in TABLES.items()
              if (rows := _read(spark, f"{store}/{name}", table.schema)) is not None]
    result = counts[0] if counts else spark.createDataFrame([], "table_name string, n_rows bigint")
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


MERGES = {"chat_cells": C.merge_chat_cells, "gift_cells": C.merge_gift_cells, "nick_index": N.merge_nick_index,
          "gift_sender_index": lambda rows: rows.select("id", *N.INDEX_KEY).distinct()}


def _merged(spark: SparkSession, store: str, new: dict[str, DataFrame],
            events: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """New rows, made from ``events``, joined with the stored ones of the partitions that they fall into."""
    parts = {}
    touched = events.select(epoch_day("b_start_time").alias("start_day")).distinct()
    for name, rows in new.items():
        # Each day is a folder, so their list is short. Rows dealt out by day would crowd in few tasks.
        kept = read_table(spark, store, name).join(F.broadcast(touched), "start_day", "left_semi")
        start, *others = ("family", "key", "qualifier") if "family" in rows.columns else ("bStartTime", "userNick", "userId")
        merged = MERGES[name](_dealt(kept.unionByName(rows), start, *others))
        parts[name] = (merged.withColumn("start_day", epoch_day(start)), touched)
    return parts


def update(spark: SparkSession, store: str, chats: DataFrame, gifts: DataFrame) -> dict[str, int]:
    """Load all files that no earlier run has loaded; returns how many there were of each log.

    Afterwards the store equals a rebuild from all files so far. Late lines join
    their cells and nickname spans, and of several gifts in a cell the last in
    input order stays, whenever it arrives.
    """
    finish_changes(spark, store)
    buckets, tz = _settings(spark, store)
    new = {}
    for kind, raw in (("chat", chats), ("gift", gifts)):
        known = read_table(spark, store, f"{kind}_files").select("file_name").distinct()
        new[kind] = lines_of(raw, known, "left_anti").select(*raw.columns)
    counts = {kind: rows.select("file_name").distinct().count() for kind, rows in new.items()}
    if any(counts.values()):
        chat_events, gift_events = L.chat_events(new["chat"]), L.gift_events(new["gift"])
        own = {name: (_dealt(rows, *ALL[name].order), rows) for name, rows in _upkeep(new["chat"], new["gift"], uuid4().hex).items()}
        replace_partitions(spark, store, own
                           | _merged(spark, store, _chat_tables(chat_events, buckets, tz), chat_events)
                           | _merged(spark, store, _gift_tables(gift_events, buckets, tz), gift_events))
    return counts


# ---------------------------------------------------------------------------
# Repairing, erasing, auditing
# ---------------------------------------------------------------------------

def repaired_number(text: Column) -> Column:
    """A number without outer blanks and without one ending of a point and zeros."""
    return F.regexp_replace(F.trim(text), r"\.0+\z", "")


def replay_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Repair chat lines whose only fault is how a number is written, and load them.

    Returns the repaired lines as chat events. They leave the quarantine in the
    same change that puts them into cells and nickname index, so another replay
    finds nothing. Lines that stay unparsable stay in quarantine.
    """
    finish_changes(spark, store)
    held = read_table(spark, store, "chat_quarantine")
    tried = held.withColumn("text", F.struct(*held.columns)).drop("reason").withColumns(
        {name: repaired_number(F.col(name)) for name in ("b_start_time", "chat_now")})
    lines = L.classify_chat(tried)
    ensure_checkpoint_dir(spark)
    repaired = lines.where(F.col("reason").isNull()).select(*L.CHAT_EVENT_COLUMNS, "run").checkpoint()
    events = repaired.select(*L.CHAT_EVENT_COLUMNS)
    if not repaired.isEmpty():
        left = (lines.where(F.col("reason").isNotNull())
                .join(F.broadcast(repaired.select("run").distinct()), "run", "left_semi").select("text.*"))
        parts = _merged(spark, store, _chat_tables(events, *_settings(spark, store)), events)
        replace_partitions(spark, store, parts | {"chat_quarantine": (_dealt(left, *ALL["chat_quarantine"].order), repaired)})
    return events


def erase_viewers(spark: SparkSession, store: str, viewers: DataFrame) -> DataFrame:
    """Erase all rows about the viewers in column ``user_id``, compared exactly.

    Only partitions that hold such rows are rewritten. Returns ``table_name``,
    ``n_before``, ``n_erased`` and ``n_after`` of each table. Unparsable lines
    of these viewers go as well. Unknown or repeated ids change nothing.
    """
    finish_changes(spark, store)
    ensure_checkpoint_dir(spark)
    # Stored apart, as the ids may come from the tables that are about to change.
    gone = viewers.select(F.col("user_id").alias("_viewer")).distinct().checkpoint()
    before, erased, parts = contents(spark, store).collect(), {}, {}
    for name, table in ALL.items():
        if table.viewer is None:
            continue
        rows, same = read_table(spark, store, name), F.col(table.viewer) == F.col("_viewer")
        hits = rows.join(gone, same, "left_semi").groupBy(table.part).count().checkpoint()
        erased[name] = hits.agg(F.sum("count")).first()[0] or 0
        if erased[name]:
            left = rows.join(F.broadcast(hits.select(table.part)), table.part, "left_semi").join(gone, same, "left_anti")
            parts[name] = (_dealt(left, *table.order), hits)
    if parts:
        replace_partitions(spark, store, parts)
    after = dict(contents(spark, store).collect())
    return spark.createDataFrame([(name, n, erased[name], after[name]) for name, n in before],
                                 "table_name string, n_before bigint, n_erased bigint, n_after bigint")


def audit_cells(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Per broadcast with valid lines in the log: how many there are and how many its stored cells hold.

    ``bucket``, ``first_ms`` and ``last_ms`` are read back from the stored UTC keys;
    they are null where nothing is stored. A broadcast with fewer stored than
    logged lines needs a reload.
    """
    bucket, bj_id, time = key_parts("key")
    stored = (cells.select(bj_id.alias("bj_id"), F.col("family").cast("bigint").alias("b_start_time"),
                           bucket.alias("bucket"), time.alias("time"), "n_messages")
              .groupBy("bj_id", "b_start_time")
              .agg(F.sum("n_messages").alias("n_stored"), F.min("bucket").alias("bucket"),
                   F.min("time").alias("first"), F.max("time").alias("last")))
    logged = events.groupBy("bj_id", "b_start_time").agg(F.count(F.lit(1)).alias("n_lines"))
    return logged.join(stored, ["bj_id", "b_start_time"], "left").select(
        "bj_id", "b_start_time", "n_lines", F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"),
        "bucket", key_text_ms("first").alias("first_ms"), key_text_ms("last").alias("last_ms"))


def main(argv: list[str] | None = None) -> int:
    from liveplex.session import get_session

    parser = argparse.ArgumentParser(prog="liveplex.plans.store")
    parser.add_argument("job", choices=["rebuild", "update", "replay", "erase", "audit"])
    parser.add_argument("--store", required=True)
    parser.add_argument("--chats", help="chat log table (Parquet), for rebuild, update and audit")
    parser.add_argument("--gifts", help="gift log table (Parquet), for rebuild and update")
    parser.add_argument("--viewer", action="append", default=[], help="a viewer to erase; may be repeated")
    parser.add_argument("--buckets", type=int, default=1, help="salt buckets of a rebuilt store")
    parser.add_argument("--output", help="where to write the report (Parquet); printed if not given")
    args = parser.parse_args(argv)
    needed = {"rebuild": ["chats", "gifts"], "update": ["chats", "gifts"], "audit": ["chats"], "erase": ["viewer"]}
    for name in needed.get(args.job, []):
        if not getattr(args, name):
            parser.error(f"{args.job} needs --{name}")

    spark = get_session(f"liveplex-store-{args.job}")
    chats = L.read_chat_log(spark, args.chats) if args.chats else None
    gifts = L.read_gift_log(spark, args.gifts) if args.gifts else None
    if args.job == "rebuild":
        report = rebuild(spark, args.store, chats, gifts, args.buckets)
    elif args.job == "update":
        update(spark, args.store, chats, gifts)
        report = contents(spark, args.store)
    elif args.job == "replay":
        report = replay_quarantine(spark, args.store)
    elif args.job == "erase":
        report = erase_viewers(spark, args.store, spark.createDataFrame([(v,) for v in args.viewer], "user_id string"))
    else:
        report = audit_cells(read_table(spark, args.store, "chat_cells"), L.chat_events(chats))
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
