"""Search in everything said in chat, from a stored word index.

The index lists, for every word, the messages that hold it. It is cut into
folders by a checksum of the word and sorted inside, so a search reads only
the lists of its own words. Messages are stored by day, and only the days of
the hits are read. One build answers any number of searches.

Run as ``python -m liveplex.plans.search build --store ... --chats ...`` and then
``python -m liveplex.plans.search find --store ... --text "..." --output ...``.
"""

from __future__ import annotations

import argparse
import sys
from unicodedata import normalize
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from liveplex.operators.words import words_of
from liveplex.plans.incremental import epoch_day
from liveplex.plans.tables import write_parallelism
from liveplex.session import ensure_checkpoint_dir
from liveplex.sources import logs as L

FOLDERS = 64
MESSAGES = ("file_name string, line_no bigint, bj_id string, b_start_time bigint, user_id string, user_nick string, "
            "chat_now bigint, chat_text string, day bigint")
LISTS = "word string, day bigint, file_name string, line_no bigint, folder int"
PLACE = ["day", "file_name", "line_no"]


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Texts in Unicode's composed form (NFC), so that decomposed Hangul compares equal."""
    return text.map(lambda t: normalize("NFC", t))


def build_word_index(events: DataFrame, store: str) -> None:
    """Store chat events and their word index at ``store``, replacing what an earlier build left."""
    tasks = write_parallelism(events)
    messages = events.withColumn("day", epoch_day("chat_now"))
    (messages.repartitionByRange(tasks, *PLACE).sortWithinPartitions(*PLACE)
     .select("file_name", "line_no", "bj_id", "b_start_time", "user_id", "user_nick", "chat_now", "chat_text", "day")
     .write.mode("overwrite").partitionBy("day").parquet(f"{store}/messages"))
    words = messages.select(*PLACE, F.explode(F.array_distinct(words_of(composed("chat_text")))).alias("word"))
    folder = (F.crc32(F.col("word").cast("binary")) % FOLDERS).cast("int")
    # The places break ties, so that a word that is said everywhere fills several files.
    order = ["folder", "word", *PLACE]
    (words.withColumn("folder", folder).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .select("word", *PLACE, "folder").write.mode("overwrite").partitionBy("folder").parquet(f"{store}/words"))


def word_lists(spark: SparkSession, store: str, words: list[str]) -> DataFrame:
    """The index rows of ``words``, read from their folders alone."""
    folders = sorted({crc32(word.encode()) % FOLDERS for word in words})
    return (spark.read.schema(LISTS).parquet(f"{store}/words")
            .where(F.col("folder").isin(folders) & F.col("word").isin(words)))


def search_chats(spark: SparkSession, store: str, texts: list[str]) -> DataFrame:
    """Messages that hold every word of a search text, whole and in any order, with the text as ``search``.

    Case, punctuation and Unicode form don't matter. A text without words finds
    nothing, and a repeated text counts once.
    """
    asked = (spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "search string")
             .withColumn("words", F.array_distinct(words_of(composed("search")))))
    needed = [(row["search"], word, len(row["words"])) for row in asked.collect() for word in row["words"]]
    needs = spark.createDataFrame(needed, "search string, word string, n int")
    ensure_checkpoint_dir(spark)
    # A message has one row for each of its words, also where its line was stored twice.
    hits = (word_lists(spark, store, sorted({word for _, word, _ in needed})).select("word", *PLACE).distinct()
            .join(needs, "word").groupBy("search", "n", *PLACE).agg(F.count(F.lit(1)).alias("found"))
            .where("found = n").select("search", *PLACE).checkpoint())
    days = [row["day"] for row in hits.select("day").distinct().collect()]
    messages = spark.read.schema(MESSAGES).parquet(f"{store}/messages").where(F.col("day").isin(days))
    return messages.join(hits, PLACE).select(
        "search", "file_name", "line_no", "bj_id", "b_start_time", "user_id", "user_nick", "chat_now", "chat_text")


def main(argv: list[str] | None = None) -> int:
    from liveplex.session import get_session

    parser = argparse.ArgumentParser(prog="liveplex.plans.search")
    parser.add_argument("job", choices=["build", "find"])
    parser.add_argument("--store", required=True)
    parser.add_argument("--chats", help="chat log table (Parquet), for build")
    parser.add_argument("--text", action="append", default=[], help="a search text, for find; may be repeated")
    parser.add_argument("--output", help="where find writes its messages (Parquet)")
    args = parser.parse_args(argv)
    if not (args.chats if args.job == "build" else args.output):
        parser.error("build needs --chats, find needs --output")
    spark = get_session(f"liveplex-search-{args.job}")
    if args.job == "build":
        build_word_index(L.chat_events(L.read_chat_log(spark, args.chats)), args.store)
    else:
        search_chats(spark, args.store, args.text).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
