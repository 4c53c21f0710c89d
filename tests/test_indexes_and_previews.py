"""Queries whose output has a free part (ids, which rows are shown) checked on the rest."""

from pyspark.sql import functions as F

from liveplex.operators import cells as C
from liveplex.plans import jobs as J
from liveplex.plans import queries as Q
from liveplex.plans.reference_sql import NICK_INDEX, VALID_CHAT, VALID_GIFT, with_
from tests.logs import chat_log
from tests.oracle import compare

NICK_INDEX_SQL = with_(VALID_CHAT, NICK_INDEX) + "SELECT * FROM nick_index"
GIFT_SENDERS_SQL = with_(VALID_GIFT) + """
SELECT DISTINCT user_id AS userId, user_nick AS userNick, b_start_time AS bStartTime FROM valid_gift
"""


def test_nick_index_build(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    index = Q.nick_index_build(spark, base)
    assert compare(index.drop("id"), base, NICK_INDEX_SQL) == []
    assert index.select("id").distinct().count() == index.count()
    again = Q.nick_index_build(spark, base)
    assert index.exceptAll(again).count() == 0


def test_gift_sender_index_build(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    index = Q.gift_sender_index_build(spark, base)
    assert compare(index.drop("id"), base, GIFT_SENDERS_SQL) == []
    assert index.select("id").distinct().count() == index.count()


def test_nick_index_purge_keeps_later_broadcasts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    kept = Q.nick_index_purge(spark, base)
    full = Q.nick_index_build(spark, base)
    want = full.where(F.col("bStartTime") >= Q.PURGE_CUTOFF_MS)
    assert kept.exceptAll(want).count() == 0 and want.exceptAll(kept).count() == 0
    everything = Q.nick_index_purge(spark, base, cutoff_ms=2**62)
    assert everything.count() == 0


def test_cell_preview_rows_are_cells(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    shown = Q.cell_preview(spark, base, 20)
    assert shown.count() == 20 and shown.distinct().count() == 20
    assert shown.exceptAll(Q.chat_cells(spark, base)).count() == 0


def test_sql_over_views_binds_parameters(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    df = Q.sql_over_views(spark, base)
    assert df.columns == ["family", "chat_rows", "big_gift_rows"]
    chat = Q.chat_cells(spark, base).groupBy("family").agg(F.count_distinct("key"))
    gift = Q.gift_cells(spark, base).where("amount >= 100").groupBy("family").agg(F.count_distinct("key"))
    got = df.collect()
    assert {r.family: r.chat_rows for r in got if r.chat_rows} == dict(chat.collect())
    assert {r.family: r.big_gift_rows for r in got if r.big_gift_rows} == dict(gift.collect()) != {}
    from liveplex.operators.views import run_sql
    odd = run_sql(spark, "SELECT count(*) AS n FROM chat_family WHERE key = :k", k="x' OR '1'='1")
    assert odd.first().n == 0


def test_shared_nickname_is_spread_over_sorted_files(spark, tmp_path):
    rows = [("star" if i % 10 else "other", f"u{i:05d}", i) for i in range(4000)]
    J.write_index(spark.createDataFrame(rows, "userNick string, userId string, bStartTime long"), str(tmp_path / "i"), shards=4)
    files = sorted((tmp_path / "i").glob("part-*.parquet"))
    tables = [spark.read.parquet(str(f)).collect() for f in files]
    assert len([t for t in tables if len(t) > 500]) == 4
    assert [tuple(r) for t in tables for r in t] == sorted(rows)


def test_stored_lookup_prunes_and_ignores_unknown_names(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    J.build_nick_store(spark, Q.chat_log(spark, base), str(tmp_path))
    want = Q.messages_while_nick(spark, base)
    nicks = [r.userNick for r in want.select("userNick").distinct().collect()]
    found = J.lookup_nicks(spark, str(tmp_path), [*nicks, nicks[0], "nobody at all"])
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) != []
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [In(userNick" in plan or "PushedFilters: [IsNotNull(userNick)" in plan or "In(userNick" in plan
    assert "dynamicpruning" in plan
    assert J.lookup_nicks(spark, str(tmp_path), []).count() == 0


def test_stored_lookup_keeps_the_broadcasts_of_a_day_together(spark, tmp_path):
    rows = [{"b_start_time": str(start), "chat_now": str(start + second)} for start in [*range(1000, 9000, 1000), 90_000_000]
            for second in (0, 5000)]
    J.build_nick_store(spark, chat_log(spark, rows), str(tmp_path))
    assert {p.name for p in (tmp_path / "chat/cells").glob("*=*")} == {"start_day=0", "start_day=1"}
    found = J.lookup_nicks(spark, str(tmp_path), ["A"]).collect()
    assert sorted(r.bStartTime for r in found) == [*range(1000, 9000, 1000), 90_000_000]


def test_bucket_files_are_sorted(spark, data_dir, tmp_path):
    cells = Q.chat_cells(spark, f"{data_dir}/sf0.001", 5)
    C.cluster_cells(cells, 5).write.parquet(str(tmp_path / "b"))
    for file in (tmp_path / "b").glob("part-*.parquet"):
        rows = [(r.key, r.qualifier, r.family) for r in spark.read.parquet(str(file)).collect()]
        assert rows == sorted(rows) and len({r[0].split("^")[0] for r in rows}) <= 1
