"""Chat search from the stored word index (messages made up by the tests)."""

import unicodedata

from liveplex.plans import search as S
from liveplex.sources import logs as L
from tests.logs import chat_log

TEXTS = ["노래 한 곡!", "노래방", unicodedata.normalize("NFD", "한곡 노래"), "CLIP it, clip", "clip", "", "🎉", "it", "it"]


def found(spark, store, *texts):
    return sorted((r.search, r.line_no) for r in S.search_chats(spark, store, list(texts)).collect())


def test_messages_with_all_words(spark, tmp_path):
    store = str(tmp_path / "store")
    log = chat_log(spark, [dict(chat_text=t) for t in TEXTS] + [dict(chat_text="it", chat_now="bad")])
    S.build_word_index(L.chat_events(log.unionByName(log.where("line_no = 5"))), store)
    assert found(spark, store, "노래") == [("노래", 1), ("노래", 3)]
    assert found(spark, store, "곡 한 노래") == [("곡 한 노래", 1)]
    assert found(spark, store, "it clip", "Clip clip", "it clip", "none", "clip none", "!?") == [
        ("Clip clip", 4), ("Clip clip", 5), ("Clip clip", 5), ("it clip", 4)]
    assert found(spark, store) == found(spark, store, "🎉") == []
    # A later build replaces the earlier one.
    S.build_word_index(L.chat_events(log.where("line_no = 8")), store)
    assert found(spark, store, "it", "clip") == [("it", 8)]


def test_a_search_reads_only_its_words_and_days(spark, tmp_path):
    store = str(tmp_path / "store")
    day = 86_400_000
    log = chat_log(spark, [dict(chat_text=f"word{i} all", chat_now=str(i * day)) for i in range(40)])
    S.build_word_index(L.chat_events(log), store)
    lists = S.word_lists(spark, store, ["word7"])
    assert len(lists.inputFiles()) > 20
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word,word7)" in plan
    answer = S.search_chats(spark, store, ["word7 ALL"])
    assert "PartitionFilters: [isnotnull(day" in answer._jdf.queryExecution().executedPlan().toString()
    assert [r.chat_now for r in answer.collect()] == [7 * day]


def test_empty_log(spark, tmp_path):
    S.build_word_index(L.chat_events(chat_log(spark, [])), str(tmp_path / "store"))
    assert found(spark, str(tmp_path / "store"), "a b") == []
