"""Build small chat and gift log tables for tests (all values made up)."""

from liveplex.sources.logs import CHAT_LOG_SCHEMA, GIFT_LOG_SCHEMA

CHAT_DEFAULTS = dict(bj_id="bj1", bj_name="n", b_title="t", b_start_time="1000000",
                     all_viewer="1", pc_viewer="1", mobile_viewer="0", relay_viewer="0",
                     total_viewer="1", user_titles="", user_id="u1", login_index="1",
                     user_nick="A", is_mobile="0", userflag="0", grade="user", chat_text="hi",
                     chat_now="1000000", version="1", up_count="0", file_name="f1", line_no=1)

GIFT_DEFAULTS = dict(bj_id="bj1", bj_name="n", b_title="t", b_start_time="1000000",
                     all_viewer="1", pc_viewer="1", mobile_viewer="0", relay_viewer="0",
                     total_viewer="1", user_id="u1", login_index="1", user_nick="A",
                     balloon_num="10", now_time="1000000", version="1", up_count="0",
                     file_name="g1", line_no=1)


def _rows(defaults, rows):
    out = []
    for i, r in enumerate(rows):
        row = dict(defaults)
        row["line_no"] = i + 1
        row.update(r)
        out.append(row)
    return out


def chat_log(spark, rows):
    names = [f.name for f in CHAT_LOG_SCHEMA.fields]
    data = [tuple(r[n] for n in names) for r in _rows(CHAT_DEFAULTS, rows)]
    return spark.createDataFrame(data, CHAT_LOG_SCHEMA)


def gift_log(spark, rows):
    names = [f.name for f in GIFT_LOG_SCHEMA.fields]
    data = [tuple(r[n] for n in names) for r in _rows(GIFT_DEFAULTS, rows)]
    return spark.createDataFrame(data, GIFT_LOG_SCHEMA)
