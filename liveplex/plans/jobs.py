"""Batch jobs with input and output locations as arguments.

Run as ``python -m liveplex.plans.jobs <job> --input ... --output ...``.

* ``load-chat-cells``: chat log -> typed events and quarantine -> cell table
* ``load-gift-cells``: gift log -> typed events and quarantine -> cell table
* ``export-gifts``: gift log -> key-sorted gzip Parquet export (the default job)
* ``export-chats``: chat log -> key-sorted gzip Parquet export
* ``build-nick-index``: chat log -> nickname index sorted by nickname
* ``settle-gifts``: gift log -> weekly payout statements, beside the lines that can't be paid

Each job first parses the log once into a Parquet dataset split by status
(valid events beside quarantined lines), then builds its output from the
typed events, so the raw text is scanned once and later stages read only the
columns they need.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveplex.operators import cells as C
from liveplex.operators import nicknames as N
from liveplex.operators import payouts as PO
from liveplex.plans import tables as TB
from liveplex.sources import logs as L

CHAT_EXPORT_COLUMNS = ["key", "bStartTime", "userId", "chatText", "timestamp"]
GIFT_EXPORT_COLUMNS = ["key", "bStartTime", "userId", "balloonNum", "timestamp"]
EXPORT_ORDER = ["key", "userId", "bStartTime"]


def ingest_chats(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Parse a chat log into ``out`` (events and quarantine); return the events."""
    L.ingest_chat_log(raw, out)
    return L.read_ingested_events(spark, out, L.CHAT_EVENT_COLUMNS)


def ingest_gifts(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Parse a gift log into ``out`` (events and quarantine); return the events."""
    L.ingest_gift_log(raw, out)
    return L.read_ingested_events(spark, out, L.GIFT_EVENT_COLUMNS)


def load_chat_cells(spark: SparkSession, raw: DataFrame, out: str,
                    buckets: int = 1, tz: str = "UTC", part: str = "family") -> DataFrame:
    """Load a chat log into a cell table at ``out/cells``; quarantine under ``out/ingest``.

    The table is partitioned by ``part``, see :func:`liveplex.plans.tables.write_cells`.
    """
    events = ingest_chats(spark, raw, f"{out}/ingest")
    TB.write_cells(C.chat_cells(events, buckets, tz), f"{out}/cells", part)
    return TB.read_chat_cells(spark, f"{out}/cells")


def load_gift_cells(spark: SparkSession, raw: DataFrame, out: str,
                    buckets: int = 1, tz: str = "UTC", on_conflict: str = "last") -> DataFrame:
    """Load a gift log into a cell table at ``out/cells``."""
    events = ingest_gifts(spark, raw, f"{out}/ingest")
    TB.write_cells(C.gift_cells(events, buckets, tz, on_conflict), f"{out}/cells")
    return TB.read_gift_cells(spark, f"{out}/cells")


def chat_export_rows(cells: DataFrame) -> DataFrame:
    """Chat cells in the five-column export schema, first message per cell."""
    return cells.select("key", F.col("family").cast("bigint").alias("bStartTime"),
                        F.col("qualifier").alias("userId"),
                        F.get(F.col("messages"), 0).alias("chatText"),
                        F.col("ts").alias("timestamp"))


def gift_export_rows(cells: DataFrame) -> DataFrame:
    """Gift cells in the five-column export schema."""
    return cells.select("key", F.col("family").cast("bigint").alias("bStartTime"),
                        F.col("qualifier").alias("userId"),
                        F.col("amount").alias("balloonNum"), F.col("ts").alias("timestamp"))


def export_chats(spark: SparkSession, raw: DataFrame, out: str, buckets: int = 1) -> DataFrame:
    """Export all chat cells of a log as key-sorted gzip Parquet at ``out``."""
    cells = C.chat_cells(L.chat_events(raw), buckets)
    TB.export_parquet(chat_export_rows(cells), out, EXPORT_ORDER)
    return spark.read.parquet(out)


def export_gifts(spark: SparkSession, raw: DataFrame, out: str, buckets: int = 1) -> DataFrame:
    """Export all gift cells of a log (last gift per cell wins) as sorted gzip Parquet."""
    cells = C.gift_cells(L.gift_events(raw), buckets)
    TB.export_parquet(gift_export_rows(cells), out, EXPORT_ORDER)
    return spark.read.parquet(out)


def write_index(index: DataFrame, path: str, search_field: str = "userNick",
                shards: int | None = None) -> None:
    """Replace the index at ``path``, range-partitioned and sorted on the search field.

    The other columns break ties, so a nickname that very many viewers share is
    spread over several files.

    ``shards`` is the number of files (key ranges); by default the session's
    shuffle parallelism.
    """
    order = [search_field, *(c for c in index.columns if c != search_field)]
    (index.repartitionByRange(shards or TB.write_parallelism(index), *order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))


def build_nick_index(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Build the nickname index from a chat log and store it sorted by nickname."""
    write_index(N.nick_index(L.chat_events(raw)), out)
    return spark.read.parquet(out)


def build_nick_store(spark: SparkSession, raw: DataFrame, out: str, buckets: int = 1) -> None:
    """Store the nickname index and the cells of a chat log below ``out``, for lookups."""
    build_nick_index(spark, raw, f"{out}/index")
    load_chat_cells(spark, raw, f"{out}/chat", buckets, part="start_day")


def lookup_nicks(spark: SparkSession, store: str, nicks: list[str] | DataFrame) -> DataFrame:
    """What was said under nicknames, from the tables of ``build_nick_store`` alone.

    ``nicks`` is a list or a table with a column ``userNick``. A list reaches the
    index scan as a filter. Of the cell table only the days are read on which the hits' broadcasts started.
    """
    index = TB.read_index(spark, f"{store}/index")
    if isinstance(nicks, DataFrame):
        hits = index.join(nicks.select("userNick").distinct(), "userNick", "left_semi")
    else:
        hits = index.where(F.col("userNick").isin(*nicks) if nicks else F.lit(False))
    days = hits.select(TB.epoch_day("bStartTime").alias("start_day"))
    return N.messages_while_nick(hits, TB.read_chat_cells_of_days(spark, f"{store}/chat/cells", days))


def build_gift_sender_index(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Build the gift sender index from a gift log and store it sorted by nickname."""
    write_index(N.gift_sender_index(L.gift_events(raw)), out)
    return spark.read.parquet(out)


def settle_gifts(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write payout statements to ``out/statements`` and invalid gift lines, which aren't paid, to ``out/unpaid``."""
    L.gift_rejects(raw).write.parquet(f"{out}/unpaid")
    statements = PO.weekly_statements(PO.arrived_gifts(raw))
    statements.write.parquet(f"{out}/statements")
    return spark.read.schema(statements.schema).parquet(f"{out}/statements")


def _read_log(spark: SparkSession, path: str, kind: str, text: bool) -> DataFrame:
    if text:
        return L.read_chat_text(spark, path) if kind == "chat" else L.read_gift_text(spark, path)
    return L.read_chat_log(spark, path) if kind == "chat" else L.read_gift_log(spark, path)


def main(argv: list[str] | None = None) -> int:
    from liveplex.session import get_session

    parser = argparse.ArgumentParser(prog="liveplex.plans.jobs")
    parser.add_argument("job", nargs="?", default="export-gifts",
                        choices=["load-chat-cells", "load-gift-cells", "export-gifts",
                                 "export-chats", "build-nick-index", "build-nick-store", "lookup-nicks",
                                 "settle-gifts"])
    parser.add_argument("--input", required=True,
                        help="log table (Parquet) or text folder; for lookup-nicks the store")
    parser.add_argument("--nick", action="append", default=[], help="a nickname to look up; may be repeated")
    parser.add_argument("--output", required=True)
    parser.add_argument("--text", action="store_true", help="input is a folder of TSV log files")
    parser.add_argument("--buckets", type=int, default=1)
    parser.add_argument("--tz", default="UTC")
    args = parser.parse_args(argv)

    spark = get_session(f"liveplex-{args.job}")
    if args.job == "lookup-nicks":
        lookup_nicks(spark, args.input, args.nick).write.parquet(args.output)
        return 0
    kind = "gift" if "gift" in args.job else "chat"
    raw = _read_log(spark, args.input, kind, args.text)
    if args.job == "load-chat-cells":
        load_chat_cells(spark, raw, args.output, args.buckets, args.tz)
    elif args.job == "load-gift-cells":
        load_gift_cells(spark, raw, args.output, args.buckets, args.tz)
    elif args.job == "export-gifts":
        export_gifts(spark, raw, args.output, args.buckets)
    elif args.job == "export-chats":
        export_chats(spark, raw, args.output, args.buckets)
    elif args.job == "settle-gifts":
        settle_gifts(spark, raw, args.output)
    elif args.job == "build-nick-store":
        build_nick_store(spark, raw, args.output, args.buckets)
    else:
        build_nick_index(spark, raw, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
