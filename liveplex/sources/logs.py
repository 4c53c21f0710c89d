"""Chat and gift log sources: schemas, parsing, validation and quarantine.

A log line is delivered as text fields. Parsing keeps the fields the rest of
the library needs, turns the time and amount fields into integers and decides
whether the line is usable. Invalid lines are never silently dropped: they are
classified (``short`` or ``bad_number``) so they can be written beside the
valid ones and repaired or reported.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of one chat log line (tab-separated, no header, no quoting).
CHAT_FIELDS = [
    "bj_id", "bj_name", "b_title", "b_start_time",
    "all_viewer", "pc_viewer", "mobile_viewer", "relay_viewer", "total_viewer",
    "user_titles", "user_id", "login_index", "user_nick",
    "is_mobile", "userflag", "grade", "chat_text", "chat_now",
    "version", "up_count",
]

# Field order of one gift ("star balloon") log line.
GIFT_FIELDS = [
    "bj_id", "bj_name", "b_title", "b_start_time",
    "all_viewer", "pc_viewer", "mobile_viewer", "relay_viewer", "total_viewer",
    "user_id", "login_index", "user_nick", "balloon_num", "now_time",
    "version", "up_count",
]

# Plain integers: optional sign, digits only. Anchored to the whole value so a
# padded or suffixed number (" 12", "12.0") is rejected before casting.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _log_schema(fields: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, T.StringType()) for name in fields]
        + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    )


CHAT_LOG_SCHEMA = _log_schema(CHAT_FIELDS)
GIFT_LOG_SCHEMA = _log_schema(GIFT_FIELDS)

CHAT_EVENT_COLUMNS = ["bj_id", "b_start_time", "b_title", "user_id", "user_nick",
                      "chat_text", "chat_now", "file_name", "line_no"]
GIFT_EVENT_COLUMNS = ["bj_id", "b_start_time", "b_title", "user_id", "user_nick",
                      "balloon_num", "now_time", "file_name", "line_no"]


def read_chat_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a chat log table stored as Parquet, with its declared all-text schema."""
    return spark.read.schema(CHAT_LOG_SCHEMA).parquet(path)


def read_gift_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a gift log table stored as Parquet, with its declared all-text schema."""
    return spark.read.schema(GIFT_LOG_SCHEMA).parquet(path)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Strictly parse a decimal integer; NULL when malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def _classify(raw: DataFrame, required: list[str], numbers: dict[str, str]) -> DataFrame:
    """Add parsed number columns and ``reason`` (NULL for a valid line)."""
    parsed = {name: parse_integer(F.col(name), type_name) for name, type_name in numbers.items()}
    any_missing = F.lit(False)
    for name in required + list(numbers):
        any_missing = any_missing | F.col(name).isNull()
    any_bad = F.lit(False)
    for name in numbers:
        any_bad = any_bad | parsed[name].isNull()
    reason = (F.when(any_missing, F.lit("short"))
              .when(any_bad, F.lit("bad_number")))
    return raw.select(
        *[c for c in raw.columns if c not in numbers],
        *[parsed[name].alias(name) for name in numbers],
        reason.alias("reason"),
    )


def classify_chat(raw: DataFrame) -> DataFrame:
    """Chat lines with parsed ``b_start_time``/``chat_now`` and a rejection ``reason``."""
    return _classify(
        raw,
        required=["bj_id", "b_title", "user_id", "user_nick", "chat_text"],
        numbers={"b_start_time": "bigint", "chat_now": "bigint"},
    )


def classify_gifts(raw: DataFrame) -> DataFrame:
    """Gift lines with parsed times and amount and a rejection ``reason``."""
    return _classify(
        raw,
        required=["bj_id", "b_title", "user_id", "user_nick"],
        numbers={"b_start_time": "bigint", "now_time": "bigint", "balloon_num": "int"},
    )


def chat_events(raw: DataFrame) -> DataFrame:
    """Valid chat lines as typed events (one row per valid line, repeats kept)."""
    return (classify_chat(raw).where(F.col("reason").isNull())
            .select(*CHAT_EVENT_COLUMNS))


def gift_events(raw: DataFrame) -> DataFrame:
    """Valid gift lines as typed events (one row per valid line, repeats kept)."""
    return (classify_gifts(raw).where(F.col("reason").isNull())
            .select(*GIFT_EVENT_COLUMNS))


def chat_rejects(raw: DataFrame) -> DataFrame:
    """Chat lines that cannot be parsed, with the reason."""
    return (classify_chat(raw).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def gift_rejects(raw: DataFrame) -> DataFrame:
    """Gift lines that cannot be parsed, with the reason."""
    return (classify_gifts(raw).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


@contextmanager
def open_partitions(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Within it, a task writes up to ``most`` partitions side by side.

    Otherwise Spark first sorts all rows of a task by partition, which holds
    the task's whole text in memory or spills it.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_ingested(classified: DataFrame, event_columns: list[str], out: str) -> None:
    """Write valid events and quarantined lines side by side in one pass.

    The output is one Parquet dataset partitioned by ``status``: ``status=valid``
    holds typed events, ``status=short`` and ``status=bad_number`` the
    quarantined lines. Readers prune to the partition they need.
    """
    status = F.coalesce(F.col("reason"), F.lit("valid")).alias("status")
    with open_partitions(classified.sparkSession):
        (classified.select(*event_columns, "reason", status)
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("status").parquet(out))


def _read_ingested(spark: SparkSession, out: str, event_columns: list[str]) -> DataFrame:
    """What :func:`write_ingested` wrote. The schema is declared, as an empty log leaves no file to infer it from."""
    kinds = {"b_start_time": "bigint", "chat_now": "bigint", "now_time": "bigint", "balloon_num": "int", "line_no": "bigint"}
    fields = [f"{name} {kinds.get(name, 'string')}" for name in [*event_columns, "reason", "status"]]
    return spark.read.schema(", ".join(fields)).parquet(out)


def read_ingested_events(spark: SparkSession, out: str, event_columns: list[str]) -> DataFrame:
    """Typed events written by :func:`write_ingested`."""
    return _read_ingested(spark, out, event_columns).where(F.col("status") == "valid").select(*event_columns)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines written by :func:`write_ingested`."""
    return (_read_ingested(spark, out, ["file_name", "line_no"]).where(F.col("status") != "valid")
            .select("file_name", "line_no", "reason"))


def ingest_chat_log(raw: DataFrame, out: str) -> None:
    """Parse a chat log, writing typed events and quarantine under ``out``."""
    write_ingested(classify_chat(raw), CHAT_EVENT_COLUMNS, out)


def ingest_gift_log(raw: DataFrame, out: str) -> None:
    """Parse a gift log, writing typed events and quarantine under ``out``."""
    write_ingested(classify_gifts(raw), GIFT_EVENT_COLUMNS, out)


# --------------------------------------------------------------------------
# Raw text files
# --------------------------------------------------------------------------

def _folder_path(folder: str) -> str:
    """The folder as a plain path, as it appears inside file URIs."""
    path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "", folder)
    path = re.sub(r"^file:", "", path)
    if "://" not in folder and not folder.startswith("file:"):
        path = os.path.abspath(path)
    return path.rstrip("/")


def numbered_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Text lines of the files under ``folder`` whose name matches ``pattern``.

    Returns ``value``, ``file_name`` (path relative to ``folder``) and
    ``line_no`` (1-based). Files are read in parallel splits; the line number
    is the number of lines in earlier splits of the same file (a small
    per-split summary) plus the position inside the split.
    """
    lines = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern)
             .text(folder)
             .select("value",
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("row_id")))
    return number_lines(lines, folder)


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Assign file-relative names and 1-based line numbers to split-tagged lines."""
    splits = (lines.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "block_start", "first_row",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"))
    prefix = re.escape(_folder_path(folder)) + "/"
    # File paths arrive percent-encoded (a space is %20); decode them, keeping "+" as is.
    decoded = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    # One row per split of a file: sent to the lines, so that no text is shuffled.
    return (lines.join(F.broadcast(splits), ["file_path", "block_start"])
            .select("value",
                    F.regexp_extract(decoded, "^(?:file:)?(?:/{2})?.*?" + prefix + "(.*)$", 1)
                    .alias("file_name"),
                    (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1)
                    .alias("line_no")))


def split_fields(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Split tab-separated lines into the named text fields (NULL past the end)."""
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(fields)],
                        "file_name", "line_no")


def read_chat_text(spark: SparkSession, folder: str, pattern: str = "chat_*.log") -> DataFrame:
    """Raw chat log rows read from tab-separated text files under ``folder``."""
    return split_fields(numbered_lines(spark, folder, pattern), CHAT_FIELDS)


def read_gift_text(spark: SparkSession, folder: str, pattern: str = "star_*.log") -> DataFrame:
    """Raw gift log rows read from tab-separated text files under ``folder``."""
    return split_fields(numbered_lines(spark, folder, pattern), GIFT_FIELDS)


def _parse(classified: DataFrame, event_columns: list[str], on_error: str) -> DataFrame:
    if on_error == "reject":
        return classified.where(F.col("reason").isNull()).select(*event_columns)
    if on_error == "fail":
        bad = F.concat(F.lit("unparsable log line ("), F.col("reason"), F.lit("): "),
                       F.coalesce(F.col("file_name"), F.lit("?")), F.lit(":"),
                       F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
        # The check rides on a column every caller keeps, so it cannot be pruned.
        checked = classified.withColumn(
            "line_no", F.when(F.col("reason").isNotNull(), F.raise_error(bad))
            .otherwise(F.col("line_no")))
        return checked.select(*event_columns)
    raise ValueError("on_error must be 'fail' or 'reject'")


def parse_chat(raw: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed chat events; ``on_error="fail"`` stops the job at the first bad line.

    With ``"reject"`` bad lines are left out here and found with
    :func:`chat_rejects` (or written beside the events by :func:`ingest_chat_log`).
    """
    return _parse(classify_chat(raw), CHAT_EVENT_COLUMNS, on_error)


def parse_gifts(raw: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed gift events; ``on_error="fail"`` stops the job at the first bad line."""
    return _parse(classify_gifts(raw), GIFT_EVENT_COLUMNS, on_error)
