"""Audience, keywords and look-alike nicknames against plain Python, and loads of empty logs (rows made up by the tests)."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from liveplex.operators import audience, cells, nicknames, payouts, suggestions, timejoins, words
from liveplex.plans import jobs as J
from liveplex.sources import logs as L
from tests.logs import chat_log, gift_log


@pytest.mark.parametrize("chunk", [1000, 3_600_000])
def test_watch_time_equals_a_plain_integral(spark, chunk):
    rnd = random.Random(7)
    rows = [dict(bj_id=rnd.choice("ab"), b_start_time=rnd.choice(["0", "5", "+5", "x"]), total_viewer=str(rnd.choice([0, 3, 9, 9, 40])),
                 chat_now=str(rnd.randrange(-3000, 20000, 500)), user_id=None) for _ in range(150)]
    rows += [dict(bj_id="once", chat_now="77"), dict(total_viewer=None), dict(total_viewer="1.5"), dict(chat_now="")]
    chats, gifts = rows[::2], [{("now_time" if k == "chat_now" else k): v for k, v in r.items()} for r in rows[1::2]]
    readings = defaultdict(lambda: defaultdict(int))
    for r in rows:
        start, at, viewers = (r.get(k, d) for k, d in (("b_start_time", "1000000"), ("chat_now", "1000000"), ("total_viewer", "1")))
        if all(v and re.fullmatch("[+-]?[0-9]+", v) for v in (start, at, viewers)):
            steps = readings[r.get("bj_id", "bj1"), int(start)]
            steps[int(at)] = max(steps[int(at)], int(viewers))
    want = {}
    for who, steps in readings.items():
        times = sorted(steps)
        area = sum(steps[a] * (b - a) for a, b in zip(times, times[1:]))
        peak = max(steps.values())
        want[who] = (peak, min(t for t in times if steps[t] == peak), area / 3_600_000,
                     area / (times[-1] - times[0]) if len(times) > 1 else None)
    got = audience.watch_time(audience.viewer_readings(chat_log(spark, chats), gift_log(spark, gifts)), chunk)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


def test_keywords_equal_plain_scores(spark):
    rnd = random.Random(3)
    pool = ["Clip", "clip!", "노래", "노래방", "gg", "GG gg", "12", "🎉", "é", "e", "z", "Z-z", ""]
    rows = [dict(bj_id=rnd.choice("abc"), b_start_time=rnd.choice("12"), chat_text=" ".join(rnd.choices(pool, k=rnd.randint(0, 5)))) for _ in range(90)]
    rows += [dict(bj_id="mute", chat_text="!"), dict(bj_id="bad", chat_now="x", chat_text="clip")]
    uses = defaultdict(Counter)
    for r in rows[:-1]:
        uses[r["bj_id"], int(r.get("b_start_time", 1000000))].update(re.findall(r"[^\W_]+", r["chat_text"].lower()))
    want = []
    for who, count in uses.items():
        scored = [(-round(n * math.log(len(uses) / sum(w in c for c in uses.values())), 6), w.encode(), w, n) for w, n in count.items()]
        want += [(*who, rank, w, n, -s) for rank, (s, _, w, n) in enumerate(sorted(scored)[:3], 1)]
    got = words.broadcast_keywords(L.chat_events(chat_log(spark, rows)), 3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_lookalikes_differ_in_spelling_and_viewer(spark):
    hangul = "별빛"
    rows = [dict(user_id=u, user_nick=n) for u, n in [
        ("u1", hangul), ("u2", unicodedata.normalize("NFD", hangul)), ("u3", f" {hangul}\t"), ("u3", f" {hangul}\t"),
        ("u1", "Same"), ("u2", "Same"), ("u4", "own"), ("u4", "OWN"), ("u5", "a b"), ("u6", "ab"), ("u7", "Éa"), ("u8", "éA")]]
    got = nicknames.lookalike_nicknames(L.chat_events(chat_log(spark, rows)))
    assert Counter((r.look, r.user_id) for r in got.collect()) == Counter(
        [(hangul, "u1"), (hangul, "u2"), (hangul, "u3"), ("éa", "u7"), ("éa", "u8")])


def test_empty_logs_give_empty_tables(spark, tmp_path):
    chats, gifts, out = chat_log(spark, []), gift_log(spark, []), str(tmp_path)
    assert J.ingest_chats(spark, chats, f"{out}/c").columns == L.CHAT_EVENT_COLUMNS
    assert J.ingest_gifts(spark, gifts, f"{out}/g").isEmpty()
    assert L.read_quarantine(spark, f"{out}/c").isEmpty() and L.read_quarantine(spark, f"{out}/g").isEmpty()
    assert J.load_chat_cells(spark, chats, f"{out}/cells").isEmpty() and J.load_gift_cells(spark, gifts, f"{out}/gifts").isEmpty()
    J.build_nick_store(spark, chats, f"{out}/store")
    assert J.lookup_nicks(spark, f"{out}/store", ["A"]).isEmpty()


@pytest.mark.parametrize("chunk", [7, 3600])
def test_chats_after_gifts_equal_all_pairs(spark, chunk):
    rnd = random.Random(9)
    chats = [dict(user_id=rnd.choice("uv"), chat_now=str(rnd.randrange(-50_000, 90_000)), chat_text=str(i)) for i in range(80)]
    gifts = [dict(user_id=rnd.choice("uw"), now_time=str(rnd.randrange(-50_000, 90_000, 1500)), balloon_num=str(i)) for i in range(40)]
    held = [cells.chat_cells(L.chat_events(chat_log(spark, chats))), cells.gift_cells(L.gift_events(gift_log(spark, gifts)))]
    one, other = ([r.asDict() for r in table.collect()] for table in held)
    want = Counter((c["key"], c["messages"][0], g["key"], g["amount"]) for c in one for g in other
                   if c["qualifier"] == g["qualifier"] and c["ts"] // 1000 >= g["ts"] // 1000 - 20)
    got = timejoins.chats_after_gifts(*held, 20, chunk)
    assert want and Counter((r.chat_key, r.chat, r.gift_key, r.amount) for r in got.collect()) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_plain_edit_distances(spark):
    rnd = random.Random(11)
    name = lambda: "".join(rnd.choice("abB별é🎉 ") for _ in range(rnd.randint(0, 9)))
    rows = [dict(user_nick=name(), user_id=rnd.choice("uvw"), chat_now=str(rnd.randint(0, 99))) for _ in range(150)]
    rows += [dict(user_nick=unicodedata.normalize("NFD", "별별이네")), dict(user_nick="long" * 60), dict(user_nick="bad", chat_now="x")]
    asked = {name() for _ in range(120)} | {" 별별이네", "LONG" * 59 + "lng", "bad", "nothing near"}
    look = lambda nick: unicodedata.normalize("NFC", nick).lower().strip()
    known = defaultdict(list)
    for r in rows[:-1]:
        known[r["user_nick"]].append((r.get("user_id", "u1"), int(r.get("chat_now", 1000000))))
    want = set()
    for nick in asked - set(known):
        far = {k: edits(look(nick), look(k)) for k in known}
        want |= {(nick, k, d, len({u for u, _ in known[k]}), max(t for _, t in known[k]))
                 for k, d in far.items() if d == min(far.values()) and d <= 2}
    questions = spark.createDataFrame([(n,) for n in asked], "userNick string")
    got = suggestions.nick_suggestions(L.chat_events(chat_log(spark, rows)), questions).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_each_gift_is_paid_in_the_week_it_arrived(spark):
    at = lambda day, hour=0: str(int(datetime(2024, 1, day, hour, tzinfo=timezone.utc).timestamp() * 1000))
    rows = [dict(now_time=at(7, 23), balloon_num="5", file_name="g_2024010723.tsv"),   # Sunday
            dict(now_time=at(7, 23), balloon_num="5", file_name="g_2024010801.tsv"),   # its copy on Monday
            dict(now_time=at(7, 22), balloon_num="-2", file_name="g_2024010800.tsv"),  # late
            dict(now_time=at(8), balloon_num="+0", file_name="g_2024010800.tsv"),
            dict(now_time=at(9), balloon_num="9", file_name="g_2024010900.tsv", bj_name=None),
            dict(now_time=at(9), balloon_num="9", file_name="g_2024011500.tsv", bj_name=None),
            dict(now_time=at(9), balloon_num="nine", file_name="g_2024010900.tsv")]
    got = payouts.weekly_statements(payouts.arrived_gifts(gift_log(spark, rows))).orderBy("week").collect()
    assert [tuple(r) for r in got] == [("bj1", date(2024, 1, 1), 1, 5, 0, 0), ("bj1", date(2024, 1, 8), 3, 7, 1, -2)]
