"""Checks of the non-SQL jobs against brute force and known bounds."""

import math
from collections import defaultdict

import pytest

from liveplex.operators import activity as A
from liveplex.plans import queries as Q


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return [tuple(r) for r in Q.chats(spark, f"{data_dir}/sf0.01")
            .select("bj_id", "b_start_time", "user_id", "user_nick", "chat_text", "chat_now",
                    "file_name", "line_no").collect()]


@pytest.mark.parametrize("chunk_ms", [60_000, 3_600_000, 10**13])
def test_spans_independent_of_chunking(spark, data_dir, chunk_ms):
    events = Q.chats(spark, f"{data_dir}/sf0.01")
    base = sorted(tuple(r) for r in A.nick_spans(events, chunk_ms=10**13).collect())
    assert sorted(tuple(r) for r in A.nick_spans(events, chunk_ms=chunk_ms).collect()) == base


@pytest.mark.parametrize("chunk_ms", [60_000, 600_000, 10**13])
def test_sessions_independent_of_chunking(spark, data_dir, chunk_ms, lines):
    events = Q.chats(spark, f"{data_dir}/sf0.01")
    got = sorted(tuple(r) for r in A.viewer_chat_sessions(events, chunk_ms=chunk_ms).collect())
    by = defaultdict(list)
    for bj, start, user, _, _, now, _, _ in lines:
        by[(bj, start, user)].append(now)
    want = []
    for key, times in by.items():
        times.sort()
        sessions = [[times[0]]]
        for t in times[1:]:
            if t - sessions[-1][-1] > 600_000:
                sessions.append([t])
            else:
                sessions[-1].append(t)
        want += [(*key, i + 1, s[0], s[-1], len(s)) for i, s in enumerate(sessions)]
    assert got == sorted(want)


@pytest.mark.parametrize("chunk_ms", [1_000, 60_000, 10**13])
def test_next_rows_independent_of_chunking(spark, data_dir, chunk_ms):
    from liveplex.operators import cells as C
    from liveplex.operators import views as V
    base = f"{data_dir}/sf0.01"
    cells = C.chat_cells(Q.chats(spark, base))
    want = sorted(tuple(r) for r in V.next_message(cells, chunk_ms=10**13).collect())
    assert sorted(tuple(r) for r in V.next_message(cells, chunk_ms=chunk_ms).collect()) == want
    replies = sorted(tuple(r) for r in A.gift_reply_delay(Q.chats(spark, base), Q.gifts(spark, base),
                                                         chunk_ms=chunk_ms).collect())
    full = sorted(tuple(r) for r in A.gift_reply_delay(Q.chats(spark, base), Q.gifts(spark, base),
                                                      chunk_ms=10**13).collect())
    assert replies == full
