"""How much loads hold in memory, read and write (rows made up by the tests)."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from liveplex.operators import activity as A
from liveplex.operators import learning as ML
from liveplex.plans import jobs as J
from liveplex.plans import store as ST
from liveplex.plans import tables as TB
from liveplex.sources import logs as L
from tests.logs import chat_log, gift_log

DAY = 86_400_000


def _reload(spark, log, out):
    cells = J.load_chat_cells(spark, log, out)
    TB.reload_families(cells.localCheckpoint(), f"{out}/cells")


@pytest.mark.parametrize("load", [
    pytest.param(lambda spark, log, out: J.load_chat_cells(spark, log, out), id="cells"),
    pytest.param(lambda spark, log, out: J.ingest_chats(spark, log, f"{out}/ingest"), id="events"),
    pytest.param(lambda spark, log, out: L.ingest_chat_log(log, f"{out}/ingest"), id="quarantine"),
    pytest.param(_reload, id="reload"),
])
def test_log_text_is_split_without_sorting_it(spark, tmp_path, monkeypatch, load):
    name, at_once, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet

    def noting(self, path, *args, **options):
        at_once[os.path.basename(path)] = int(spark.conf.get(name))
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    load(spark, chat_log(spark, [{}, dict(chat_now="bad"), dict(chat_text=None)]), str(tmp_path))
    assert at_once["ingest"] > 3
    # Cells stay sorted by key, and the setting is put back.
    assert at_once.get("cells", 0) == 0 and int(spark.conf.get(name)) == 0


def test_the_model_reads_the_chat_log_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(text):
        read.add(1)
        return text

    chats = chat_log(spark, [dict(user_id=f"u{i}") for i in range(40)])
    chats = chats.withColumn("chat_text", F.udf(noted, "string")("chat_text"))
    gifts = gift_log(spark, [dict(user_id=f"u{i}", now_time=str(DAY)) for i in range(0, 40, 2)])
    scored = ML.gift_propensity(L.chat_events(chats).where("length(chat_text) > 0"), L.gift_events(gifts))
    assert scored.count() == 40
    once = read.value
    scored.collect()
    assert read.value == once


def test_equal_deliveries_are_found_without_moving_all_fields(spark):
    rows = [dict(version="1"), dict(version="1"), dict(version="2"), dict(version=None), dict(version=""), dict(version="-"),
            dict(b_start_time="+1000000"), dict(bj_name="a", b_title="bc"), dict(bj_name="ab", b_title="c")]
    found = A.chat_line_dedup(chat_log(spark, rows))
    assert sorted((r.line_no, r.copies) for r in found.collect()) == [(1, 2)] + [(i, 1) for i in range(3, 10)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert all("b_title" not in line for line in plan.split("\n") if "Exchange" in line)


def test_broadcasts_of_a_day_share_a_folder_of_the_store(spark, tmp_path):
    store = str(tmp_path / "store")
    starts = [str(DAY + i) for i in range(5)]
    chats = chat_log(spark, [dict(b_start_time=s, user_id=f"u{s}") for s in starts] + [dict(b_start_time=f"{DAY + 9}.0")])
    gifts = gift_log(spark, [dict(b_start_time=s) for s in starts])

    def folders():
        return {f for table in ("chat_cells", "gift_cells") for f in os.listdir(f"{store}/{table}") if "=" in f}

    ST.rebuild(spark, store, chats, gifts)
    assert folders() == {"start_day=1"}
    assert ST.replay_quarantine(spark, store).count() == 1
    assert folders() == {"start_day=1"} and ST.read_table(spark, store, "chat_cells").count() == 6
    ST.erase_viewers(spark, store, spark.createDataFrame([(f"u{starts[0]}",)], "user_id string"))
    assert folders() == {"start_day=1"} and ST.read_table(spark, store, "chat_cells").count() == 5
