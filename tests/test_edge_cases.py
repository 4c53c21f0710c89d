"""Hand-written cases for the rules the library settles (all rows made up)."""

from pyspark.sql import functions as F

from liveplex.operators import cells as C
from liveplex.operators import nicknames as N
from liveplex.operators import search as S
from liveplex.operators import timejoins as T
from liveplex.operators import views as V
from liveplex.plans import jobs as J
from liveplex.sources import logs as L
from tests.logs import chat_log, gift_log

S0 = 1582635623000  # a broadcast start


def test_export_keeps_real_start_time(spark, tmp_path):
    raw = chat_log(spark, [dict(b_start_time=str(S0), chat_now=str(S0 + 5))])
    row = J.export_chats(spark, raw, str(tmp_path / "out")).first()
    assert row.bStartTime == S0 and row.key == "0^bj1^20200225-130023.005"


def test_two_messages_in_one_millisecond(spark):
    raw = chat_log(spark, [dict(chat_text="second", line_no=2), dict(chat_text="first", line_no=1)])
    cells = C.chat_cells(L.chat_events(raw)).collect()
    assert len(cells) == 1 and cells[0].messages == ["first", "second"]
    assert cells[0].n_messages == 2


def test_gift_conflict_last_and_sum(spark):
    raw = gift_log(spark, [dict(balloon_num="5"), dict(balloon_num="7")])
    ev = L.gift_events(raw)
    assert C.gift_cells(ev).first().amount == 7
    assert C.gift_cells(ev, on_conflict="sum").first().amount == 12
    conflict = C.gift_cell_conflicts(ev).first()
    assert (conflict.n_gifts, conflict.kept, conflict.total) == (2, 7, 12)


def test_twelve_buckets_sort_as_text(spark):
    rows = [dict(bj_id=f"bj{i}", chat_now=str(S0 + i)) for i in range(40)]
    cells = C.chat_cells(L.chat_events(chat_log(spark, rows)), buckets=12)
    laid = C.cluster_cells(cells, 12)
    parts = laid.select(F.spark_partition_id().alias("p"), "bucket").distinct().collect()
    assert all(r.p == r.bucket for r in parts)
    report = {r.bucket: r for r in C.bucket_layout_report(laid).collect()}
    keys = sorted(r.first_key for r in report.values())
    ten = [i for i, k in enumerate(keys) if k.startswith("10^")]
    two = [i for i, k in enumerate(keys) if k.startswith("2^")]
    assert ten and two and max(ten) < min(two)


def test_validation_and_reasons(spark):
    raw = chat_log(spark, [
        dict(bj_id="bj_id", b_start_time="b_start_time", chat_now="chat_now"),  # header line
        dict(chat_text=None, chat_now=None, version=None, up_count=None),       # short line
        dict(chat_now=" 12"), dict(chat_now="12.0"), dict(chat_now="+12"),
        dict(chat_now="0012"), dict(chat_text=""), dict(chat_text='say "hi"'),
        dict(b_start_time="99999999999999999999"), dict(version=None, up_count=None),
    ])
    reasons = {r.line_no: r.reason for r in L.chat_rejects(raw).collect()}
    assert reasons == {1: "bad_number", 2: "short", 3: "bad_number", 4: "bad_number",
                       9: "bad_number"}
    valid = {r.line_no: r for r in L.chat_events(raw).collect()}
    assert valid[5].chat_now == 12 and valid[6].chat_now == 12
    assert valid[7].chat_text == "" and valid[8].chat_text == 'say "hi"'
    assert 10 in valid


def _index_and_cells(spark, rows):
    ev = L.chat_events(chat_log(spark, rows))
    return ev, N.nick_index(ev), C.chat_cells(ev)


def test_nickname_used_once(spark):
    ev, index, cells = _index_and_cells(spark, [dict(user_nick="Solo", chat_now=str(S0 + 10))])
    hits = N.index_hits(index, spark.createDataFrame([("Solo",)], ["userNick"]))
    assert N.messages_while_nick(hits, cells).count() == 0
    assert N.messages_while_nick(hits, cells, bounds="closed", messages="all").count() == 1


def test_nickname_a_b_a_span(spark):
    rows = [dict(user_nick="A", chat_now=str(S0)), dict(user_nick="B", chat_now=str(S0 + 5000)),
            dict(user_nick="A", chat_now=str(S0 + 10000)), dict(user_nick="A", chat_now=str(S0 + 20000))]
    ev, index, cells = _index_and_cells(spark, rows)
    hits = N.index_hits(index, spark.createDataFrame([("A",)], ["userNick"]))
    got = sorted(r.ts for r in N.messages_while_nick(hits, cells).collect())
    assert got == [S0, S0 + 5000, S0 + 10000]  # B's message inside A's span, last second out
    from liveplex.operators.activity import nick_spans
    spans = sorted((r.span_no, r.user_nick, r.n_lines) for r in nick_spans(ev, chunk_ms=7000).collect())
    assert spans == [(1, "A", 1), (2, "B", 1), (3, "A", 2)]


def test_overlapping_broadcasts_stay_apart(spark):
    rows = [dict(b_start_time=str(S0), user_nick="N", chat_now=str(S0 + 1000)),
            dict(b_start_time=str(S0), user_nick="N", chat_now=str(S0 + 9000)),
            dict(bj_id="bj2", b_start_time=str(S0 + 1), user_nick="M", chat_now=str(S0 + 5000))]
    ev, index, cells = _index_and_cells(spark, rows)
    hits = N.index_hits(index, spark.createDataFrame([("N",)], ["userNick"]))
    got = N.messages_while_nick(hits, cells, bounds="closed").collect()
    assert sorted(r.ts for r in got) == [S0 + 1000, S0 + 9000]


def test_unknown_nickname(spark):
    ev, index, cells = _index_and_cells(spark, [dict()])
    hits = N.index_hits(index, spark.createDataFrame([("nobody",)], ["userNick"]))
    assert N.messages_by_nick(hits, cells).count() == 0


def test_chats_near_gifts_bounds(spark):
    g = S0 + 100_000
    chats = chat_log(spark, [dict(chat_now=str(g - 21_000), chat_text="early"),
                             dict(chat_now=str(g - 20_000), chat_text="edge"),
                             dict(chat_now=str(g + 86_400_000), chat_text="day after")])
    gifts = gift_log(spark, [dict(now_time=str(g))])
    cc = C.chat_cells(L.chat_events(chats), with_bj_id=True)
    gc = C.gift_cells(L.gift_events(gifts), with_bj_id=True)
    near = sorted(r.chat for r in T.chats_near_gifts(cc, gc).collect())
    assert near == ["edge"]
    after = sorted(r.chat for r in T.chats_after_gifts(cc, gc).collect())
    assert after == ["day after", "edge"]


def test_token_and_exact_search(spark):
    films = spark.createDataFrame([(1, "The Big One"), (2, "Bigger"), (3, "big-river"), (4, " Big"),
                                   (5, "Big"), (6, None)], "film_id bigint, name string")
    token = sorted(r.film_id for r in S.search(films, "name", "Big", "token").collect())
    exact = sorted(r.film_id for r in S.search(films, "name", "Big", "exact").collect())
    assert token == [1, 3, 4, 5] and exact == [5]


def test_index_written_twice_same_ids(spark, tmp_path):
    raw = chat_log(spark, [dict(user_id="x"), dict(user_id="y", user_nick="B")])
    a = {r.userId: r.id for r in J.build_nick_index(spark, raw, str(tmp_path / "a")).collect()}
    b = {r.userId: r.id for r in J.build_nick_index(spark, raw, str(tmp_path / "a")).collect()}
    assert a == b and len(set(a.values())) == 2


def test_next_message(spark):
    rows = [dict(chat_now=str(S0 + i * 1000), chat_text=f"m{i}") for i in range(3)]
    got = sorted((r.chat, r.next_chat) for r in
                 V.next_message(C.chat_cells(L.chat_events(chat_log(spark, rows)))).collect())
    assert got == [("m0", "m1"), ("m1", "m2"), ("m2", None)]


def test_fail_mode_stops_the_job(spark):
    import pytest
    raw = chat_log(spark, [dict(), dict(chat_now=" 12")])
    assert L.parse_chat(raw, "reject").count() == 1
    with pytest.raises(Exception, match="unparsable log line"):
        L.parse_chat(raw, "fail").collect()


def test_scans_and_map_views(spark):
    rows = [dict(user_id="u1", chat_text="a"), dict(user_id="u2", chat_text="b"),
            dict(user_id="u1", chat_now="1000001", chat_text="c")]
    cells = C.chat_cells(L.chat_events(chat_log(spark, rows)))
    pairs = spark.createDataFrame([("1000000", "u2")], ["family", "qualifier"])
    assert [r.qualifier for r in V.scan_columns(cells, pairs).collect()] == ["u2"]
    assert V.scan_columns(cells, pairs.limit(0)).count() == 0
    view = V.chat_family_view(cells)
    picked = {r.key: (r.u1, r.u2) for r in V.pick_qualifiers(view, ["u1", "u2"]).collect()}
    assert sorted(picked.values(), key=str) == sorted([("a", "b"), ("c", None)], key=str)
    assert V.where_present(view, "u2").count() == 1
    assert C.count_rows(cells).first().n == 3 and C.count_rows(cells, True).first().n == 2
    assert V.scan_family(cells, "1000000").count() == 3


def test_viewer_list_of_gift_rows(spark):
    gifts = gift_log(spark, [dict(user_id="b"), dict(user_id="a"), dict(user_id="B")])
    view = V.gift_family_view(C.gift_cells(L.gift_events(gifts)))
    row = V.viewer_list(view).first()
    assert row.user_ids == "B,a,b" and row.n_users == 3


def test_resolve_cells_and_delete(spark):
    from liveplex.plans.tables import delete_where
    cells = spark.createDataFrame(
        [("k", "f", "q", 1, 5, 1), ("k", "f", "q", 1, 7, 2), ("k2", "f", "q", 2, 1, 1)],
        "key string, family string, qualifier string, ts bigint, amount int, load_no int")
    last = {r.key: r.amount for r in C.resolve_cells(cells).collect()}
    total = {r.key: r.amount for r in C.resolve_cells(cells, on_conflict="sum").collect()}
    assert last == {"k": 7, "k2": 1} and total == {"k": 12, "k2": 1}
    kept = delete_where(cells, F.col("amount") > 4)
    assert kept.count() == 1
    assert delete_where(cells, F.lit(None).cast("boolean")).count() == 3


def test_constant_family(spark):
    rows = [dict(b_start_time="1000000"), dict(b_start_time="1000001", line_no=2, chat_text="x")]
    cells = C.chat_cells(L.chat_events(chat_log(spark, rows)), family="chat").collect()
    assert len(cells) == 1 and cells[0].family == "chat" and cells[0].messages == ["hi", "x"]


def test_dedup_tells_null_from_empty(spark):
    from liveplex.operators.activity import chat_line_dedup
    rows = [dict(user_titles=None, file_name="f1", line_no=3), dict(user_titles="", file_name="f1", line_no=4),
            dict(user_titles=None, file_name="f0", line_no=9), dict(user_titles=None, file_name="f2", line_no=1)]
    got = sorted((r.file_name, r.line_no, r.copies) for r in chat_line_dedup(chat_log(spark, rows)).collect())
    assert got == [("f0", 9, 3), ("f1", 4, 1)]


def test_gift_amount_rules(spark):
    amounts = [" 50", "1e3", "3000000000", "0", "-5", "+7", "007", None]
    raw = gift_log(spark, [dict(balloon_num=a) for a in amounts])
    valid = {r.line_no: r.balloon_num for r in L.gift_events(raw).collect()}
    reasons = {r.line_no: r.reason for r in L.gift_rejects(raw).collect()}
    assert valid == {4: 0, 5: -5, 6: 7, 7: 7}
    assert reasons == {1: "bad_number", 2: "bad_number", 3: "bad_number", 8: "short"}
