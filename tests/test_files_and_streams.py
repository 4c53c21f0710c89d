"""Raw text files, incremental batches and streams (files written by the tests)."""

import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from liveplex.sources import logs as L
from tests.logs import chat_log


def _chat_line(i, nick="A", now=1_000_000, text="hi", user="u1"):
    # A made-up chat log line with all 20 fields.
    fields = ["bj1", "name", "title", "1000000", "1", "1", "0", "0", "1", "", user, "1", nick,
              "0", "0", "user", text, str(now), "1.0", "0"]
    return "\t".join(fields)


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_text_reader_numbers_lines_across_splits(spark, tmp_path):
    folder = str(tmp_path / "logs")
    lines = [_chat_line(i, now=1_000_000 + i, text=f"m{i}") for i in range(3000)]
    lines[5] = "\t".join(L.CHAT_FIELDS)           # a header line
    lines[7] = "\t".join(_chat_line(7).split("\t")[:16])  # a short line
    _write(f"{folder}/chat/2026/03/02/chat_2026030201.c000.log", lines)
    _write(f"{folder}/chat/2026/03/02/chat_2026030202.c000.log", lines[:10])
    _write(f"{folder}/films.csv", ["film_id,name", "1,x"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = L.read_chat_text(spark, folder)
        rows = raw.select("file_name", "line_no", "chat_text").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3010
    big = {r.line_no: r.chat_text for r in rows if r.file_name.endswith("01.c000.log")}
    assert big[3000] == "m2999" and big[1] == "m0" and len(big) == 3000
    assert all(r.file_name.startswith("chat/2026/03/02/") for r in rows)
    reasons = {r.line_no: r.reason for r in L.chat_rejects(raw).collect()
               if r.file_name.endswith("01.c000.log")}
    assert reasons == {6: "bad_number", 8: "short"}


def _batches(raw, n):
    files = raw.select("file_name").distinct()
    numbered = files.withColumn("b", F.ntile(n).over(Window.orderBy("file_name")))
    return [raw.join(numbered.where(F.col("b") == i).select("file_name"), "file_name", "left_semi")
            for i in range(1, n + 1)]


def test_text_reader_keeps_odd_folder_and_file_names(spark, tmp_path):
    folder = str(tmp_path / "land ing")
    _write(f"{folder}/채팅/chat_2026030201 +%.log", [_chat_line(0)])
    rows = L.read_chat_text(spark, folder).select("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no) for r in rows] == [("채팅/chat_2026030201 +%.log", 1)]
