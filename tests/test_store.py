"""The store of all tables: loads, updates, repairs, erasures and stopped runs (small rows made up by the tests)."""

import glob
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liveplex.operators import cells as C
from liveplex.operators import nicknames as N
from liveplex.plans import jobs as J
from liveplex.plans import store as ST
from liveplex.plans import tables as TB
from liveplex.sources import logs as L
from tests.logs import chat_log, gift_log


def logs(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    return L.read_chat_log(spark, f"{base}/chat_log.parquet"), L.read_gift_log(spark, f"{base}/gift_log.parquet")


def same(left, right):
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def stores_equal(spark, one, other):
    return all(same(ST.read_table(spark, one, name), ST.read_table(spark, other, name)) for name in ST.TABLES)


def test_rebuild_gives_what_the_loads_give_and_leaves_nothing_old(spark, data_dir, tmp_path):
    chats, gifts = logs(spark, data_dir)
    store = str(tmp_path / "store")
    first = ST.rebuild(spark, store, chats, gifts, buckets=3).collect()
    assert same(TB.read_chat_cells(spark, f"{store}/chat_cells"), C.chat_cells(L.chat_events(chats), 3))
    assert same(TB.read_gift_cells(spark, f"{store}/gift_cells"), C.gift_cells(L.gift_events(gifts), 3))
    assert same(ST.read_table(spark, store, "nick_index").drop("start_day"), N.nick_index(L.chat_events(chats)))
    assert ST.rebuild(spark, store, chats, gifts, buckets=3).collect() == first
    few = ST.rebuild(spark, store, chats.where("line_no = 1"), gifts.where("false")).collect()
    assert dict(few)["gift_cells"] == 0 and 0 < dict(few)["chat_cells"] < dict(first)["chat_cells"]


def test_empty_logs_still_give_all_tables(spark, data_dir, tmp_path):
    chats, gifts = logs(spark, data_dir)
    store = str(tmp_path / "store")
    assert ST.contents(spark, store).isEmpty()
    rows = ST.rebuild(spark, store, chats.where("false"), gifts.where("false")).collect()
    assert dict(rows) == dict.fromkeys(ST.TABLES, 0)
    assert ST.replay_quarantine(spark, store).isEmpty()


def test_updates_equal_a_rebuild(spark, data_dir, tmp_path):
    chats, gifts = logs(spark, data_dir)
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    ST.rebuild(spark, whole, chats, gifts)
    # Half of the files first, dealt by checksum, so that many nickname spans get lines in both runs.
    part = F.crc32(F.col("file_name").cast("binary")) % 2 == 0
    new = ST.update(spark, grown, chats.where(part), gifts.where(part))
    assert new["chat"] == chats.where(part).select("file_name").distinct().count()
    ST.update(spark, grown, chats, gifts)
    assert stores_equal(spark, whole, grown)
    assert ST.update(spark, grown, chats, gifts) == {"chat": 0, "gift": 0}
    assert same(ST.read_table(spark, whole, "chat_quarantine").drop("run"), ST.read_table(spark, grown, "chat_quarantine").drop("run"))


def shuffles(rows):
    """Shuffles of whole rows, by range and by hash; not those of the short list of days."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange rangepartitioning("), len(re.findall(r"Exchange hashpartitioning\((?!start_day)", plan))


def test_rows_are_shuffled_once_on_their_way_into_the_store(spark, tmp_path):
    chats, gifts = L.chat_events(chat_log(spark, [{}])), L.gift_events(gift_log(spark, [{}]))
    assert shuffles(ST._chat_tables(chats, 1, "UTC", deal=True)["chat_cells"]) == (1, 0)
    assert shuffles(ST._gift_tables(gifts, 1, "UTC", deal=True)["gift_cells"]) == (1, 0)
    stored = {name: ST.read_table(spark, str(tmp_path), name) for name in ST.TABLES}
    for name, (merged, _) in ST._merged(spark, str(tmp_path), stored, chats).items():
        assert shuffles(merged) == (1, 0), name


def test_late_lines_take_their_place(spark, tmp_path):
    store = str(tmp_path / "store")
    line = lambda file, text: dict(file_name=file, chat_text=text)
    gift = lambda file, amount: dict(file_name=file, balloon_num=amount)
    ST.update(spark, store, chat_log(spark, [line("f2", "b"), line("f2", "b2")]), gift_log(spark, [gift("g2", "7")]))
    ST.update(spark, store, chat_log(spark, [line("f1", "a"), line("f3", "c")]), gift_log(spark, [gift("g1", "5")]))
    (cell,) = ST.read_table(spark, store, "chat_cells").collect()
    assert cell.messages == ["a", "b", "b2", "c"] and cell.n_messages == 4
    assert [r.amount for r in ST.read_table(spark, store, "gift_cells").collect()] == [7]


def test_a_stopped_change_is_finished_once(spark, tmp_path, monkeypatch):
    store, plain = str(tmp_path / "store"), str(tmp_path / "plain")
    old = chat_log(spark, [dict(user_id="u1"), dict(user_id="u2", b_start_time="5", file_name="f1")])
    new = chat_log(spark, [dict(user_id="u1", chat_text="more", file_name="f2")])
    gifts = gift_log(spark, [{}])
    ST.rebuild(spark, store, old, gifts)
    with monkeypatch.context() as patch:
        write = ST._write

        def stops(rows, store, name, overwrite):
            if name == "nick_index":
                raise RuntimeError("stopped")
            write(rows, store, name, overwrite)

        patch.setattr(ST, "_write", stops)
        with pytest.raises(RuntimeError):
            ST.update(spark, store, old.unionByName(new), gifts)
    assert ST.update(spark, store, old.unionByName(new), gifts) == {"chat": 0, "gift": 0}
    assert ST.finish_changes(spark, store) == 0
    ST.rebuild(spark, plain, old.unionByName(new), gifts)
    assert stores_equal(spark, store, plain)


def test_repaired_lines_are_loaded_once(spark, data_dir, tmp_path):
    chats, gifts = logs(spark, data_dir)
    odd = chat_log(spark, [
        dict(chat_now=" 1000000.00 ", chat_text="late", file_name="f0"), dict(b_start_time=" 1000000", chat_text="start"),
        dict(), dict(chat_now="1.5"), dict(chat_now="1000000.0.0"), dict(chat_now=""), dict(chat_now="null"),
        dict(chat_now="1000000.0", user_nick=None), dict(chat_now="\t1000000"), dict(chat_now="99999999999999999999.0")])
    chats = chats.unionByName(odd)
    mended = chats.withColumns({name: F.when(
        F.regexp_like(F.trim(F.col(name)), F.lit(r"\A[+-]?[0-9]+(\.0+)?\z")), F.regexp_replace(F.trim(F.col(name)), r"\.0+\z", ""))
        .otherwise(F.col(name)) for name in ("b_start_time", "chat_now")})
    store, clean = str(tmp_path / "store"), str(tmp_path / "clean")
    ST.rebuild(spark, store, chats, gifts)
    held = ST.read_table(spark, store, "chat_quarantine").count()
    lines = ST.replay_quarantine(spark, store)
    n = lines.count()
    assert sorted(r.chat_text for r in lines.where("b_start_time = 1000000").collect()) == ["late", "start"]
    ST.rebuild(spark, clean, mended, gifts)
    assert stores_equal(spark, store, clean)
    left = ST.read_table(spark, store, "chat_quarantine")
    assert left.count() == held - n
    # What stays is as it was written.
    assert {r.chat_now for r in left.where("bj_id = 'bj1'").collect()} == {
        "1.5", "1000000.0.0", "", "null", "1000000.0", "\t1000000", "99999999999999999999.0"}
    assert ST.replay_quarantine(spark, store).isEmpty() and stores_equal(spark, store, clean)


def test_erased_viewers_are_in_no_file(spark, data_dir, tmp_path):
    chats, gifts = logs(spark, data_dir)
    chats = chats.unionByName(chat_log(spark, [dict(user_id="Gone"), dict(user_id="gone"), dict(user_id="Gone", chat_now="x")]))
    store = str(tmp_path / "store")
    ST.rebuild(spark, store, chats, gifts)
    ids = [r[0] for r in chats.groupBy("user_id").count().orderBy(F.desc("count")).limit(3).collect()]
    who = spark.createDataFrame([(i,) for i in [*ids, "Gone", "Gone", "nobody", None]], "user_id string")
    before = {name: ST.read_table(spark, store, name).checkpoint() for name in ST.TABLES}
    report = ST.erase_viewers(spark, store, who).collect()
    assert {r.table_name for r in report} == set(ST.TABLES)
    for r in report:
        viewer = ST.TABLES[r.table_name].viewer
        kept = before[r.table_name].join(who, F.col(viewer) == who["user_id"], "left_anti")
        assert same(ST.read_table(spark, store, r.table_name), kept)
        assert r.n_before == before[r.table_name].count() == r.n_erased + r.n_after and r.n_after == kept.count()
    assert sum(r.n_erased for r in report) > 0
    # Every file below the store, read one by one so that none is skipped as hidden or partitioned.
    erased, seen = {*ids, "Gone"}, 0
    for file in glob.glob(f"{store}/**/*.parquet", recursive=True):
        content = pq.ParquetFile(file)
        for column in {"qualifier", "userId", "user_id"} & set(content.schema_arrow.names):
            viewers = content.read([column]).column(0).to_pylist()
            assert not erased & set(viewers)
            seen += len(viewers)
    assert seen > 1000
    assert "gone" in {r.userId for r in ST.read_table(spark, store, "nick_index").collect()}
    assert {r.n_erased for r in ST.erase_viewers(spark, store, who).collect()} == {0}


def test_audit_finds_what_the_stored_table_lacks(spark, tmp_path):
    rows = [dict(bj_id="a^b", chat_now="1772413756123"), dict(bj_id="a^b", chat_now="1772413756124", file_name="f2"),
            dict(bj_id="c", chat_now="1772413756123", file_name="f2"), dict(chat_now="bad")]
    log = chat_log(spark, rows)
    cells = J.load_chat_cells(spark, log.where("file_name = 'f1'"), str(tmp_path / "cells"), buckets=12)
    got = {r.bj_id: r for r in ST.audit_cells(cells, L.chat_events(log)).collect()}
    bucket = int(cells.first().key.split("^")[0])
    assert tuple(got["a^b"])[2:] == (2, 1, bucket, 1772413756123, 1772413756123)
    assert tuple(got["c"])[2:] == (1, 0, None, None, None) and len(got) == 2


def test_cells_kept_by_start_day_give_the_same_audit(spark, tmp_path):
    log = chat_log(spark, [{"b_start_time": str(start)} for start in (-1, 5, 6, 86_400_000)])
    by_day, by_family = (J.load_chat_cells(spark, log, str(tmp_path / part), 12, part=part) for part in ("start_day", "family"))
    assert {p.name for p in (tmp_path / "start_day/cells").glob("*=*")} == {"start_day=-1", "start_day=0", "start_day=1"}
    assert by_day.columns == by_family.columns and same(by_day, by_family)
    assert same(*(ST.audit_cells(cells, L.chat_events(log)) for cells in (by_day, by_family)))


def test_store_jobs_take_locations_as_arguments(spark, data_dir, tmp_path):
    store, base = str(tmp_path / "store"), f"{data_dir}/sf0.001"
    inputs = ["--store", store, "--chats", f"{base}/chat_log.parquet", "--gifts", f"{base}/gift_log.parquet"]
    assert ST.main(["rebuild", *inputs, "--output", str(tmp_path / "report")]) == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 4
    assert ST.main(["erase", "--store", store, "--viewer", "sol20", "--output", str(tmp_path / "erased")]) == 0
    assert ST.main(["audit", *inputs, "--output", str(tmp_path / "audit")]) == 0
    with pytest.raises(SystemExit):
        ST.main(["rebuild", "--store", store])
