"""Reference SQL (DuckDB dialect) stating what the named queries return.

These statements run over the raw tables registered as views (``chat_log``,
``gift_log``, ``films``, ``nick_queries``) and serve as independent checks of
the Spark plans in :mod:`liveplex.plans.queries`. They are written for
clarity, not speed, and use one salt bucket and UTC key times.
"""

from __future__ import annotations

# Valid chat and gift lines: required text present, integers plain and in range.
VALID_CHAT = """
valid_chat AS (
  SELECT bj_id, try_cast(b_start_time AS BIGINT) AS b_start_time, b_title, user_id,
         user_nick, chat_text, try_cast(chat_now AS BIGINT) AS chat_now, file_name, line_no
  FROM chat_log
  WHERE bj_id IS NOT NULL AND b_title IS NOT NULL AND user_id IS NOT NULL
    AND user_nick IS NOT NULL AND chat_text IS NOT NULL
    AND regexp_full_match(b_start_time, '[+-]?[0-9]+') AND try_cast(b_start_time AS BIGINT) IS NOT NULL
    AND regexp_full_match(chat_now, '[+-]?[0-9]+') AND try_cast(chat_now AS BIGINT) IS NOT NULL
)"""

VALID_GIFT = """
valid_gift AS (
  SELECT bj_id, try_cast(b_start_time AS BIGINT) AS b_start_time, b_title, user_id,
         user_nick, try_cast(balloon_num AS INTEGER) AS balloon_num,
         try_cast(now_time AS BIGINT) AS now_time, file_name, line_no
  FROM gift_log
  WHERE bj_id IS NOT NULL AND b_title IS NOT NULL AND user_id IS NOT NULL AND user_nick IS NOT NULL
    AND regexp_full_match(b_start_time, '[+-]?[0-9]+') AND try_cast(b_start_time AS BIGINT) IS NOT NULL
    AND regexp_full_match(now_time, '[+-]?[0-9]+') AND try_cast(now_time AS BIGINT) IS NOT NULL
    AND regexp_full_match(balloon_num, '[+-]?[0-9]+') AND try_cast(balloon_num AS INTEGER) IS NOT NULL
)"""

# Chat cells with one salt bucket: key 0^bj_id^yyyyMMdd-HHmmss.SSS (UTC).
CHAT_CELLS = """
chat_cells AS (
  SELECT '0^' || bj_id || '^' || strftime(epoch_ms(chat_now), '%Y%m%d-%H%M%S.%g') AS key,
         CAST(b_start_time AS VARCHAR) AS family, user_id AS qualifier, chat_now AS ts,
         CAST(count(*) AS INTEGER) AS n_messages,
         list(chat_text ORDER BY file_name, line_no) AS messages,
         bj_id, b_start_time
  FROM valid_chat GROUP BY bj_id, b_start_time, user_id, chat_now
)"""

GIFT_CELLS = """
gift_cells AS (
  SELECT '0^' || bj_id || '^' || strftime(epoch_ms(now_time), '%Y%m%d-%H%M%S.%g') AS key,
         CAST(b_start_time AS VARCHAR) AS family, user_id AS qualifier, now_time AS ts,
         arg_max(balloon_num, (file_name, line_no)) AS amount,
         bj_id, b_start_time
  FROM valid_gift GROUP BY bj_id, b_start_time, user_id, now_time
)"""

NICK_INDEX = """
nick_index AS (
  SELECT user_id AS userId, user_nick AS userNick, b_start_time AS bStartTime,
         min(chat_now) AS nickChangeStartTime, max(chat_now) AS nickChangeEndTime
  FROM valid_chat GROUP BY user_id, user_nick, b_start_time
)"""

HITS = """
hits AS (
  SELECT * FROM nick_index WHERE userNick IN (SELECT user_nick FROM nick_queries)
)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_NICK = with_(VALID_CHAT, CHAT_CELLS, NICK_INDEX, HITS)

MESSAGES_WHILE_NICK_SQL = _NICK + """
SELECT h.userNick, h.userId, h.bStartTime, c.key, c.ts, c.messages[1] AS chatText
FROM hits h JOIN chat_cells c
  ON c.qualifier = h.userId AND c.family = CAST(h.bStartTime AS VARCHAR)
 AND c.ts // 1000 >= h.nickChangeStartTime // 1000
 AND c.ts // 1000 < h.nickChangeEndTime // 1000
"""

MESSAGES_WHILE_NICK_CLOSED_SQL = _NICK + """
SELECT h.userNick, h.userId, h.bStartTime, c.key, c.ts,
       CAST(u.pos - 1 AS INTEGER) AS position, c.messages[u.pos] AS chatText
FROM hits h JOIN chat_cells c
  ON c.qualifier = h.userId AND c.family = CAST(h.bStartTime AS VARCHAR)
 AND c.ts >= h.nickChangeStartTime AND c.ts <= h.nickChangeEndTime
CROSS JOIN LATERAL (SELECT unnest(range(1, len(c.messages) + 1)) AS pos) u
"""

MESSAGES_BY_NICK_SQL = _NICK + """
SELECT h.userNick, h.userId, h.bStartTime, c.key, c.ts, c.messages[1] AS chatText
FROM hits h JOIN chat_cells c
  ON c.qualifier = h.userId AND c.family = CAST(h.bStartTime AS VARCHAR)
"""

NICK_TRANSCRIPTS_SQL = _NICK + """
SELECT h.userNick, h.userId, h.bStartTime, h.nickChangeStartTime, h.nickChangeEndTime,
       coalesce(string_agg(c.messages[1], ', ' ORDER BY c.ts, c.key), '') AS transcript
FROM hits h LEFT JOIN chat_cells c
  ON c.qualifier = h.userId AND c.family = CAST(h.bStartTime AS VARCHAR)
 AND c.ts // 1000 >= h.nickChangeStartTime // 1000
 AND c.ts // 1000 < h.nickChangeEndTime // 1000
GROUP BY ALL
"""

NICK_FIRST_MESSAGES_SQL = _NICK + """
SELECT userNick, CAST(rank AS INTEGER) AS rank, userId, bStartTime, key, chatText FROM (
  SELECT h.userNick, h.userId, h.bStartTime, c.key, c.messages[1] AS chatText,
         row_number() OVER (PARTITION BY h.userNick ORDER BY h.userId, c.key, h.bStartTime) AS rank
  FROM hits h JOIN chat_cells c
    ON c.qualifier = h.userId AND c.family = CAST(h.bStartTime AS VARCHAR)
) WHERE rank <= 3
"""

NICK_QUERY_RESULTS_SQL = _NICK + """
, hit_counts AS (
  SELECT userNick, count(DISTINCT userId) AS n_users, count(*) AS n_broadcasts
  FROM hits GROUP BY userNick
), msg_counts AS (
  SELECT h.userNick, count(*) AS n_messages
  FROM hits h JOIN chat_cells c
    ON c.qualifier = h.userId AND c.family = CAST(h.bStartTime AS VARCHAR)
   AND c.ts // 1000 >= h.nickChangeStartTime // 1000
   AND c.ts // 1000 < h.nickChangeEndTime // 1000
  GROUP BY h.userNick
)
SELECT q.query_id, q.user_nick, coalesce(hc.n_users, 0) AS n_users,
       coalesce(hc.n_broadcasts, 0) AS n_broadcasts, coalesce(mc.n_messages, 0) AS n_messages
FROM nick_queries q LEFT JOIN hit_counts hc ON hc.userNick = q.user_nick
LEFT JOIN msg_counts mc ON mc.userNick = q.user_nick
"""

NICK_INDEX_LOOKUP_SQL = with_(VALID_CHAT, NICK_INDEX) + """
SELECT q.query_id, i.userId, i.userNick, i.bStartTime, i.nickChangeStartTime, i.nickChangeEndTime
FROM nick_queries q JOIN nick_index i ON i.userNick = q.user_nick
"""

NICK_LAST_SEEN_SQL = with_(VALID_CHAT) + """
SELECT user_id AS userId, user_nick AS userNick, b_start_time AS bStartTime,
       max(chat_now) AS changeTime
FROM valid_chat GROUP BY ALL
"""

SHARED_NICKNAMES_SQL = with_(VALID_CHAT) + """
SELECT user_nick, count(DISTINCT user_id) AS n_users, min(chat_now) AS first_ms,
       max(chat_now) AS last_ms
FROM valid_chat GROUP BY user_nick HAVING count(DISTINCT user_id) >= 2
"""

BROADCAST_SUMMARY_SQL = with_(VALID_CHAT, VALID_GIFT) + """
, c AS (SELECT bj_id, b_start_time, count(*) n_chat_lines, count(DISTINCT user_id) n_chatters,
               min(chat_now) first_chat, max(chat_now) last_chat FROM valid_chat GROUP BY ALL),
  g AS (SELECT bj_id, b_start_time, count(*) n_gifts, count(DISTINCT user_id) n_gifters,
               sum(balloon_num)::BIGINT balloons FROM valid_gift GROUP BY ALL)
SELECT coalesce(c.bj_id, g.bj_id) AS bj_id, coalesce(c.b_start_time, g.b_start_time) AS b_start_time,
       coalesce(n_chat_lines, 0) n_chat_lines, coalesce(n_chatters, 0) n_chatters,
       coalesce(n_gifts, 0) n_gifts, coalesce(n_gifters, 0) n_gifters, coalesce(balloons, 0) balloons,
       first_chat, last_chat
FROM c FULL OUTER JOIN g ON c.bj_id = g.bj_id AND c.b_start_time = g.b_start_time
"""

TOP_GIFT_SENDERS_SQL = with_(VALID_GIFT) + """
SELECT bj_id, b_start_time, CAST(rank AS INTEGER) AS rank, user_id, balloons FROM (
  SELECT bj_id, b_start_time, user_id, balloons,
         row_number() OVER (PARTITION BY bj_id, b_start_time ORDER BY balloons DESC, user_id) AS rank
  FROM (SELECT bj_id, b_start_time, user_id, sum(balloon_num)::BIGINT balloons
        FROM valid_gift GROUP BY ALL)
) WHERE rank <= 10
"""

DAILY_BROADCASTER_GIFTS_SQL = with_(VALID_GIFT) + """
SELECT bj_id, CAST(epoch_ms(now_time) AS DATE) AS day, count(*) n_gifts,
       sum(balloon_num)::BIGINT balloons, count(DISTINCT user_id) n_senders
FROM valid_gift GROUP BY ALL
"""

PEAK_CHAT_MINUTE_SQL = with_(VALID_CHAT) + """
SELECT bj_id, b_start_time, arg_max(minute_start, (n, -minute_start)) AS minute_start,
       max(n) AS n_lines
FROM (SELECT bj_id, b_start_time, chat_now - (chat_now % 60000) AS minute_start, count(*) n
      FROM valid_chat GROUP BY ALL)
GROUP BY bj_id, b_start_time
"""

GIFT_CONVERSION_SQL = with_(VALID_CHAT, VALID_GIFT) + """
, c AS (SELECT DISTINCT bj_id, b_start_time, user_id FROM valid_chat),
  g AS (SELECT DISTINCT bj_id, b_start_time, user_id FROM valid_gift)
SELECT c.bj_id, c.b_start_time, count(*) n_chatters, count(g.user_id) n_gifting,
       count(g.user_id) / count(*) AS share
FROM c LEFT JOIN g USING (bj_id, b_start_time, user_id) GROUP BY c.bj_id, c.b_start_time
"""

GIFT_REPLY_DELAY_SQL = with_(VALID_CHAT, VALID_GIFT) + """
SELECT g.file_name, g.line_no,
       arg_min(c.chat_text, (c.chat_now, c.file_name, c.line_no)) AS reply_text,
       min(c.chat_now) - g.now_time AS delay_ms
FROM valid_gift g LEFT JOIN valid_chat c
  ON c.bj_id = g.bj_id AND c.b_start_time = g.b_start_time AND c.user_id = g.user_id
 AND c.chat_now >= g.now_time
GROUP BY g.file_name, g.line_no, g.now_time
"""

VIEWER_LOYALTY_SQL = with_(VALID_CHAT) + """
SELECT user_id, sum(n)::BIGINT n_lines, count(*) n_broadcasters,
       arg_min(bj_id, (-n, bj_id)) top_bj_id, max(n) top_lines
FROM (SELECT user_id, bj_id, count(*) n FROM valid_chat GROUP BY ALL) GROUP BY user_id
"""

VIEWER_CHAT_SESSIONS_SQL = with_(VALID_CHAT) + """
SELECT bj_id, b_start_time, user_id, CAST(session_no AS INTEGER) session_no,
       min(chat_now) first_ms, max(chat_now) last_ms, count(*) n_lines
FROM (
  SELECT *, sum(brk) OVER (PARTITION BY bj_id, b_start_time, user_id
                           ORDER BY chat_now, file_name, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM (SELECT *, CASE WHEN lag(chat_now) OVER w IS NULL OR chat_now - lag(chat_now) OVER w > 600000
                       THEN 1 ELSE 0 END AS brk
        FROM valid_chat
        WINDOW w AS (PARTITION BY bj_id, b_start_time, user_id ORDER BY chat_now, file_name, line_no))
) GROUP BY ALL
"""

NICK_SPANS_SQL = with_(VALID_CHAT) + """
SELECT user_id, CAST(span_no AS INTEGER) span_no, any_value(user_nick) user_nick,
       min(chat_now) first_ms, max(chat_now) last_ms, count(*) n_lines
FROM (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY chat_now, file_name, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
  FROM (SELECT *, CASE WHEN lag(user_nick) OVER w IS NULL OR lag(user_nick) OVER w <> user_nick
                       THEN 1 ELSE 0 END AS brk
        FROM valid_chat WINDOW w AS (PARTITION BY user_id ORDER BY chat_now, file_name, line_no))
) GROUP BY user_id, span_no
"""

LATE_LINE_REPORT_SQL = with_(VALID_CHAT) + """
SELECT file_name, line_no, chat_now, CAST(late AS INTEGER) AS late_hours FROM (
  SELECT file_name, line_no, chat_now,
         epoch(strptime(regexp_extract(file_name, '_([0-9]{10})\\.[^/]*$', 1), '%Y%m%d%H'))::BIGINT // 3600
         - chat_now // 3600000 AS late
  FROM valid_chat) WHERE late >= 1
"""

CHAT_LINE_DEDUP_SQL = with_(VALID_CHAT) + """
SELECT arg_min(l.file_name, (l.file_name, l.line_no)) AS file_name,
       arg_min(l.line_no, (l.file_name, l.line_no)) AS line_no,
       l.bj_id, any_value(v.b_start_time) b_start_time, l.user_id, l.user_nick, l.chat_text,
       any_value(v.chat_now) chat_now, CAST(count(*) AS INTEGER) copies
FROM chat_log l JOIN valid_chat v ON v.file_name = l.file_name AND v.line_no = l.line_no
GROUP BY l.bj_id, l.bj_name, l.b_title, l.b_start_time, l.all_viewer, l.pc_viewer, l.mobile_viewer,
         l.relay_viewer, l.total_viewer, l.user_titles, l.user_id, l.login_index, l.user_nick,
         l.is_mobile, l.userflag, l.grade, l.chat_text, l.chat_now, l.version, l.up_count
"""

FIELD_VALUE_COUNTS_SQL = """
SELECT value, count(*) AS n FROM (
  SELECT unnest([bj_id, bj_name, b_title, b_start_time, all_viewer, pc_viewer, mobile_viewer,
                 relay_viewer, total_viewer, user_titles, user_id, login_index, user_nick,
                 is_mobile, userflag, grade, chat_text, chat_now, version, up_count]) AS value
  FROM chat_log) WHERE value IS NOT NULL GROUP BY value
"""

INGEST_CHAT_SQL = with_(VALID_CHAT) + """
SELECT bj_id, b_start_time, b_title, user_id, user_nick, chat_text, chat_now, file_name, line_no
FROM valid_chat
"""

QUARANTINE_CHAT_SQL = """
SELECT file_name, line_no,
       CASE WHEN bj_id IS NULL OR b_title IS NULL OR user_id IS NULL OR user_nick IS NULL
                 OR chat_text IS NULL OR b_start_time IS NULL OR chat_now IS NULL THEN 'short'
            ELSE 'bad_number' END AS reason
FROM chat_log
WHERE NOT (bj_id IS NOT NULL AND b_title IS NOT NULL AND user_id IS NOT NULL
    AND user_nick IS NOT NULL AND chat_text IS NOT NULL
    AND coalesce(regexp_full_match(b_start_time, '[+-]?[0-9]+') AND try_cast(b_start_time AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(chat_now, '[+-]?[0-9]+') AND try_cast(chat_now AS BIGINT) IS NOT NULL, false))
"""

INGEST_GIFT_SQL = with_(VALID_GIFT) + """
SELECT bj_id, b_start_time, b_title, user_id, user_nick, balloon_num, now_time, file_name, line_no
FROM valid_gift
"""

QUARANTINE_GIFT_SQL = """
SELECT file_name, line_no,
       CASE WHEN bj_id IS NULL OR b_title IS NULL OR user_id IS NULL OR user_nick IS NULL
                 OR b_start_time IS NULL OR now_time IS NULL OR balloon_num IS NULL THEN 'short'
            ELSE 'bad_number' END AS reason
FROM gift_log
WHERE NOT (bj_id IS NOT NULL AND b_title IS NOT NULL AND user_id IS NOT NULL AND user_nick IS NOT NULL
    AND coalesce(regexp_full_match(b_start_time, '[+-]?[0-9]+') AND try_cast(b_start_time AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(now_time, '[+-]?[0-9]+') AND try_cast(now_time AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(balloon_num, '[+-]?[0-9]+') AND try_cast(balloon_num AS INTEGER) IS NOT NULL, false))
"""

_CELLS = with_(VALID_CHAT, CHAT_CELLS)
_GIFTS = with_(VALID_GIFT, GIFT_CELLS)

CHAT_CELLS_SQL = _CELLS + """
SELECT key, family, qualifier, ts, n_messages, messages FROM chat_cells
"""

GIFT_CELLS_SQL = _GIFTS + """
SELECT key, family, qualifier, ts, amount FROM gift_cells
"""

GIFT_CELL_TOTALS_SQL = with_(VALID_GIFT) + """
SELECT '0^' || bj_id || '^' || strftime(epoch_ms(now_time), '%Y%m%d-%H%M%S.%g') AS key,
       CAST(b_start_time AS VARCHAR) AS family, user_id AS qualifier, now_time AS ts,
       sum(balloon_num)::BIGINT AS amount, CAST(count(*) AS INTEGER) AS n_gifts
FROM valid_gift GROUP BY bj_id, b_start_time, user_id, now_time
"""

GIFT_CELL_CONFLICTS_SQL = with_(VALID_GIFT) + """
SELECT '0^' || bj_id || '^' || strftime(epoch_ms(now_time), '%Y%m%d-%H%M%S.%g') AS key,
       CAST(b_start_time AS VARCHAR) AS family, user_id AS qualifier,
       CAST(count(*) AS INTEGER) AS n_gifts, arg_max(balloon_num, (file_name, line_no)) AS kept,
       sum(balloon_num)::BIGINT AS total
FROM valid_gift GROUP BY bj_id, b_start_time, user_id, now_time HAVING count(*) >= 2
"""

CELL_FAMILY_COUNTS_SQL = _CELLS + """
SELECT family, count(DISTINCT key) n_rows, count(*) n_cells, count(DISTINCT qualifier) n_viewers,
       sum(n_messages)::BIGINT n_messages
FROM chat_cells GROUP BY family
"""

CONCAT_MESSAGES_SQL = _CELLS + """
SELECT key, family, qualifier, array_to_string(messages, '') AS text FROM chat_cells
"""

CHAT_EXPORT_SQL = _CELLS + """
SELECT key, b_start_time AS bStartTime, qualifier AS userId, messages[1] AS chatText, ts AS timestamp
FROM chat_cells
"""

GIFT_EXPORT_SQL = _GIFTS + """
SELECT key, b_start_time AS bStartTime, qualifier AS userId, amount AS balloonNum, ts AS timestamp
FROM gift_cells
"""


def java_bucket(text: str, buckets: int) -> str:
    """DuckDB expression: masked JDK string hash of ``text`` modulo ``buckets``."""
    units = ("flatten(list_transform(string_split(" + text + ", ''), lambda ch: "
             "CASE WHEN unicode(ch) > 65535 THEN [55296 + ((unicode(ch) - 65536) >> 10), "
             "56320 + ((unicode(ch) - 65536) & 1023)] ELSE [unicode(ch)] END))")
    return ("CAST((list_reduce(" + units + ", lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT)"
            " % 2147483648) % " + str(buckets) + " AS INTEGER)")


CELL_BUCKET_LAYOUT_SQL = with_(VALID_CHAT) + """
SELECT bucket, count(*) AS n_cells, min(key) AS first_key, max(key) AS last_key FROM (
  SELECT bucket, CAST(bucket AS VARCHAR) || '^' || bj_id || '^'
                 || strftime(epoch_ms(chat_now), '%Y%m%d-%H%M%S.%g') AS key
  FROM (SELECT DISTINCT bj_id, b_start_time, user_id, chat_now,
               """ + java_bucket("bj_id || '^' || CAST(b_start_time AS VARCHAR)", 12) + """ AS bucket
        FROM valid_chat)
) GROUP BY bucket
"""

CELL_KEYS_LOCAL_TIME_SQL = with_(VALID_CHAT) + """
SELECT bj_id, family, ts, bucket,
       CAST(bucket AS VARCHAR) || '^' || bj_id || '^'
       || strftime(timezone('Asia/Seoul', epoch_ms(ts)::TIMESTAMPTZ), '%Y%m%d-%H%M%S.%g') AS key
FROM (SELECT DISTINCT bj_id, CAST(b_start_time AS VARCHAR) AS family, chat_now AS ts,
             """ + java_bucket("bj_id || '^' || CAST(b_start_time AS VARCHAR)", 5) + """ AS bucket
      FROM valid_chat)
"""

CHAT_FAMILY_VIEW_SQL = _CELLS + """
SELECT family, key, map_from_entries(list((qualifier, messages[1]))) AS chat,
       max(epoch_ms(ts)) AS ts
FROM chat_cells GROUP BY family, key
"""

GIFT_FAMILY_VIEW_SQL = _GIFTS + """
SELECT family, key, map_from_entries(list((qualifier, amount))) AS star, max(epoch_ms(ts)) AS ts
FROM gift_cells GROUP BY family, key
"""

FAMILY_VIEW_FLATTEN_SQL = _CELLS + """
SELECT family, key, qualifier, messages[1] AS chat, ts FROM chat_cells
"""

# The viewer parameter: the (family, viewer) with most cells, ties by family then viewer.
CHAT_PARAM = """
param AS (SELECT family, qualifier FROM chat_cells GROUP BY family, qualifier
          ORDER BY count(*) DESC, family, qualifier LIMIT 1)"""

GIFT_PARAM = """
param AS (SELECT family, qualifier FROM gift_cells GROUP BY family, qualifier
          ORDER BY count(*) DESC, family, qualifier LIMIT 1)"""

_VIEWER = with_(VALID_CHAT, CHAT_CELLS, CHAT_PARAM)
_GIFT_VIEWER = with_(VALID_CHAT, CHAT_CELLS, VALID_GIFT, GIFT_CELLS, GIFT_PARAM)

VIEWER_COLUMN_VIEW_SQL = _VIEWER + """
SELECT key, messages[1] AS chat, epoch_ms(ts) AS ts FROM chat_cells JOIN param USING (family, qualifier)
"""

NAMED_VIEWER_COLUMNS_SQL = _VIEWER + """
, second AS (SELECT c.qualifier FROM chat_cells c JOIN param p ON c.family = p.family
             AND c.qualifier <> p.qualifier GROUP BY c.qualifier
             ORDER BY count(*) DESC, c.qualifier LIMIT 1)
SELECT c.key,
       max(CASE WHEN c.qualifier = (SELECT qualifier FROM param) THEN c.messages[1] END) AS first_viewer,
       max(CASE WHEN c.qualifier = (SELECT qualifier FROM second) THEN c.messages[1] END) AS second_viewer
FROM chat_cells c WHERE c.family = (SELECT family FROM param) GROUP BY c.key
"""

VIEWER_CHATS_BETWEEN_SQL = _VIEWER + """
, cells AS (SELECT c.* FROM chat_cells c JOIN param USING (family, qualifier)),
  lo AS (SELECT min(ts // 1000) AS lo FROM cells)
SELECT key, messages[1] AS chat, epoch_ms(ts) AS ts FROM cells, lo
WHERE ts // 1000 >= lo.lo AND ts // 1000 < lo.lo + 3600
"""

VIEWER_CHATS_AT_SECOND_SQL = _VIEWER + """
, cells AS (SELECT c.* FROM chat_cells c JOIN param USING (family, qualifier)),
  lo AS (SELECT min(ts // 1000) AS lo FROM cells)
SELECT key, messages[1] AS chat, epoch_ms(ts) AS ts FROM cells, lo WHERE ts // 1000 = lo.lo
"""

ROW_VIEWER_LISTS_SQL = _GIFTS + """
SELECT family, key, max(epoch_ms(ts)) AS ts,
       array_to_string(list_sort(list(DISTINCT qualifier)), ',') AS user_ids,
       CAST(count(DISTINCT qualifier) AS INTEGER) AS n_users
FROM gift_cells GROUP BY family, key
"""

VIEWER_ACTIVITY_TYPES_SQL = _GIFT_VIEWER + """
SELECT 'star' AS type, key, epoch_ms(ts) AS ts FROM gift_cells JOIN param USING (family, qualifier)
UNION ALL
SELECT 'chat' AS type, key, epoch_ms(ts) AS ts FROM chat_cells JOIN param USING (family, qualifier)
"""

VIEWER_PAYLOAD_UNION_SQL = _GIFT_VIEWER + """
SELECT 'star' AS source, key,
       from_hex(printf('%08X', (amount::BIGINT + 4294967296) % 4294967296)) AS payload
FROM gift_cells JOIN param USING (family, qualifier)
UNION ALL
SELECT 'chat' AS source, key, encode(messages[1]) AS payload
FROM chat_cells JOIN param USING (family, qualifier)
"""

VIEWER_GIFT_SNAPSHOT_SQL = with_(VALID_GIFT, GIFT_CELLS, GIFT_PARAM) + """
SELECT key, from_hex(printf('%08X', (amount::BIGINT + 4294967296) % 4294967296)) AS star,
       epoch_ms(ts) AS ts
FROM gift_cells JOIN param USING (family, qualifier)
"""

NEXT_MESSAGE_SQL = _CELLS + """
SELECT family, qualifier, key, ts, messages[1] AS chat,
       lead(messages[1]) OVER w AS next_chat, lead(ts) OVER w AS next_ts
FROM chat_cells WINDOW w AS (PARTITION BY family, qualifier ORDER BY ts, key)
"""

FIRST_CELL_PER_ROW_SQL = _CELLS + """
SELECT key, arg_min(family, (family, qualifier)) AS family,
       arg_min(qualifier, (family, qualifier)) AS qualifier,
       arg_min(messages[1], (family, qualifier)) AS chat
FROM chat_cells GROUP BY key
"""

VIEWER_SCAN_HEAD_SQL = _VIEWER + """
SELECT CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS rank, key, messages[1] AS chat
FROM chat_cells JOIN param USING (family, qualifier) ORDER BY key LIMIT 10
"""

GIFT_PAYLOAD_PACK_SQL = _GIFTS + """
SELECT key, family, qualifier, ts,
       from_hex(printf('%08X', (amount::BIGINT + 4294967296) % 4294967296)) AS payload
FROM gift_cells
"""

GIFT_PAYLOAD_UNPACK_SQL = _GIFTS + """
SELECT key, family, qualifier, amount FROM gift_cells
"""

CHAT_PAYLOAD_UNPACK_SQL = _CELLS + """
SELECT key, family, qualifier, CAST(pos - 1 AS INTEGER) AS position, n_messages,
       messages[pos] AS chat
FROM chat_cells, LATERAL (SELECT unnest(range(1, n_messages + 1)) AS pos)
"""

CHATS_NEAR_GIFTS_SQL = with_(VALID_CHAT, CHAT_CELLS, VALID_GIFT, GIFT_CELLS) + """
SELECT g.family, g.qualifier, g.key AS gift_key, g.ts AS gift_ts, g.amount,
       c.key AS chat_key, c.ts AS chat_ts, c.messages[1] AS chat
FROM gift_cells g JOIN chat_cells c
  ON c.family = g.family AND c.qualifier = g.qualifier AND c.bj_id = g.bj_id
 AND abs(c.ts // 1000 - g.ts // 1000) <= 20
"""

CHATS_AFTER_GIFT_UNBOUNDED_SQL = _GIFT_VIEWER + """
SELECT c.key AS chat_key, c.messages[1] AS chat, epoch_ms(c.ts) AS chat_ts,
       g.key AS gift_key, g.amount, epoch_ms(g.ts) AS gift_ts
FROM (SELECT * FROM chat_cells JOIN param USING (family, qualifier)) c
JOIN (SELECT * FROM gift_cells JOIN param USING (family, qualifier)) g
  ON c.ts // 1000 >= g.ts // 1000 - 20
"""

FILM_TITLE_TOKEN_SEARCH_SQL = """
SELECT film_id, name FROM films
WHERE list_contains(regexp_split_to_array(lower(name), '[^\\p{L}\\p{Nd}]+'), lower('Big'))
"""

FILM_TITLE_EXACT_SEARCH_SQL = """
SELECT film_id, name FROM films WHERE name = 'Big'
"""

GIFT_SENDER_LOOKUP_SQL = with_(VALID_GIFT) + """
SELECT q.query_id, s.userId, s.userNick, s.bStartTime
FROM nick_queries q JOIN (SELECT DISTINCT user_id AS userId, user_nick AS userNick,
                                 b_start_time AS bStartTime FROM valid_gift) s
  ON s.userNick = q.user_nick
"""

GIFT_SENDERS_BY_NICK_SQL = _GIFTS + """
, senders AS (SELECT DISTINCT user_id AS userId, user_nick AS userNick, b_start_time AS bStartTime
              FROM valid_gift WHERE user_nick IN (SELECT user_nick FROM nick_queries))
SELECT s.userNick, s.userId, s.bStartTime, g.key, g.ts, g.amount AS balloonNum
FROM senders s JOIN gift_cells g
  ON g.qualifier = s.userId AND g.family = CAST(s.bStartTime AS VARCHAR)
"""

VIEWER_FIRST_GIFT_DELAY_SQL = with_(VALID_CHAT, VALID_GIFT) + """
SELECT c.bj_id, c.b_start_time, c.user_id, c.first_chat, g.first_gift,
       g.first_gift - c.first_chat AS delay_ms
FROM (SELECT bj_id, b_start_time, user_id, min(chat_now) AS first_chat FROM valid_chat GROUP BY ALL) c
JOIN (SELECT bj_id, b_start_time, user_id, min(now_time) AS first_gift FROM valid_gift GROUP BY ALL) g
  USING (bj_id, b_start_time, user_id)
"""

NICK_CHANGES_PER_BROADCAST_SQL = with_(VALID_CHAT) + """
SELECT bj_id, b_start_time, count(*) FILTER (WHERE changes > 0) AS n_changers,
       sum(changes)::BIGINT AS n_changes, count(*) AS n_chatters
FROM (SELECT bj_id, b_start_time, user_id, sum(brk) AS changes FROM (
        SELECT bj_id, b_start_time, user_id,
               CASE WHEN lag(user_nick) OVER w IS NOT NULL AND lag(user_nick) OVER w <> user_nick
                    THEN 1 ELSE 0 END AS brk
        FROM valid_chat
        WINDOW w AS (PARTITION BY bj_id, b_start_time, user_id ORDER BY chat_now, file_name, line_no))
      GROUP BY ALL)
GROUP BY bj_id, b_start_time
"""

GIFT_BURSTS_SQL = with_(VALID_GIFT) + """
, m AS (SELECT bj_id, b_start_time, now_time - (now_time % 60000) AS minute_start,
               sum(balloon_num)::BIGINT AS balloons FROM valid_gift GROUP BY ALL),
  med AS (SELECT bj_id, b_start_time, quantile_cont(balloons, 0.5) AS median_minute
          FROM m GROUP BY ALL)
SELECT m.bj_id, m.b_start_time, m.minute_start, m.balloons, med.median_minute
FROM m JOIN med USING (bj_id, b_start_time) WHERE m.balloons >= 3.0 * med.median_minute
"""

VIEWER_RETURN_RATE_SQL = with_(VALID_CHAT) + """
, c AS (SELECT DISTINCT bj_id, b_start_time, user_id FROM valid_chat),
  s AS (SELECT bj_id, b_start_time,
               lead(b_start_time) OVER (PARTITION BY bj_id ORDER BY b_start_time) AS next_start
        FROM (SELECT DISTINCT bj_id, b_start_time FROM valid_chat))
SELECT c.bj_id, c.b_start_time, s.next_start, count(*) AS n_chatters,
       count(n.user_id) AS n_returning,
       CASE WHEN s.next_start IS NOT NULL THEN count(n.user_id) / count(*) END AS share
FROM c JOIN s USING (bj_id, b_start_time)
LEFT JOIN c n ON n.bj_id = c.bj_id AND n.b_start_time = s.next_start AND n.user_id = c.user_id
GROUP BY c.bj_id, c.b_start_time, s.next_start
"""

# Rows of the four stored tables, with the viewer each is about.
STORE_ROWS = """
store_rows AS (
  SELECT 'chat_cells' AS table_name, qualifier AS viewer FROM chat_cells
  UNION ALL SELECT 'gift_cells', qualifier FROM gift_cells
  UNION ALL SELECT 'nick_index', userId FROM nick_index
  UNION ALL SELECT 'gift_sender_index', user_id FROM (SELECT DISTINCT user_id, user_nick, b_start_time FROM valid_gift)
)"""

_STORE = with_(VALID_CHAT, CHAT_CELLS, VALID_GIFT, GIFT_CELLS, NICK_INDEX, STORE_ROWS) + """
, names AS (SELECT unnest(['chat_cells', 'gift_cells', 'nick_index', 'gift_sender_index']) AS table_name)
"""

LOG_STORE_REBUILD_SQL = _STORE + """
SELECT table_name, count(viewer) AS n_rows FROM names LEFT JOIN store_rows USING (table_name) GROUP BY table_name
"""

VIEWER_DATA_ERASURE_SQL = _STORE + """
, gone AS (SELECT DISTINCT userId FROM nick_index WHERE userNick = '별빛수호자')
SELECT table_name, count(viewer) AS n_before, count(userId) AS n_erased, count(viewer) - count(userId) AS n_after
FROM names LEFT JOIN store_rows USING (table_name) LEFT JOIN gone ON viewer = userId GROUP BY table_name
"""

CHAT_QUARANTINE_REPLAY_SQL = """
WITH repaired AS (
  SELECT *, regexp_replace(trim(b_start_time, ' '), '\\.0+$', '') AS s, regexp_replace(trim(chat_now, ' '), '\\.0+$', '') AS t
  FROM chat_log
)
SELECT bj_id, try_cast(s AS BIGINT) AS b_start_time, b_title, user_id, user_nick, chat_text,
       try_cast(t AS BIGINT) AS chat_now, file_name, line_no
FROM repaired
WHERE bj_id IS NOT NULL AND b_title IS NOT NULL AND user_id IS NOT NULL AND user_nick IS NOT NULL AND chat_text IS NOT NULL
  AND regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL
  AND regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL
  AND NOT (regexp_full_match(b_start_time, '[+-]?[0-9]+') AND regexp_full_match(chat_now, '[+-]?[0-9]+'))
"""

BROADCAST_WATCH_TIME_SQL = """
WITH lines AS (
  SELECT bj_id, b_start_time AS s, chat_now AS t, total_viewer AS v FROM chat_log
  UNION ALL SELECT bj_id, b_start_time, now_time, total_viewer FROM gift_log
), readings AS (
  SELECT bj_id, try_cast(s AS BIGINT) AS b_start_time, try_cast(t AS BIGINT) AS t, max(try_cast(v AS BIGINT)) AS v
  FROM lines
  WHERE regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL
    AND regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL
    AND regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT *, coalesce(lead(t) OVER (PARTITION BY bj_id, b_start_time ORDER BY t) - t, 0) AS held FROM readings
)
SELECT bj_id, b_start_time, max(v) AS peak_viewers, arg_max(t, (v, -t)) AS peak_at,
       sum(v::DOUBLE * held) / 3600000 AS viewer_hours,
       CASE WHEN sum(held) > 0 THEN sum(v::DOUBLE * held) / sum(held) END AS mean_viewers
FROM steps GROUP BY bj_id, b_start_time
"""

BROADCAST_KEYWORDS_SQL = with_(VALID_CHAT) + """
, words AS (
  SELECT bj_id, b_start_time, unnest(regexp_extract_all(lower(chat_text), '[\\p{L}\\p{N}]+')) AS word FROM valid_chat
), uses AS (SELECT bj_id, b_start_time, word, count(*) AS n_uses FROM words GROUP BY ALL),
  total AS (SELECT count(*) AS n FROM (SELECT DISTINCT bj_id, b_start_time FROM valid_chat)),
  scored AS (
  SELECT uses.*, round(n_uses * ln(n / count(*) OVER (PARTITION BY word)), 6) AS score FROM uses, total
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bj_id, b_start_time ORDER BY score DESC, encode(word)) AS word_rank FROM scored
)
SELECT bj_id, b_start_time, word_rank::INTEGER AS word_rank, word, n_uses, score FROM ranked WHERE word_rank <= 10
"""

LOOKALIKE_NICKNAMES_SQL = with_(VALID_CHAT) + """
, looks AS (
  SELECT *, regexp_replace(lower(nfc_normalize(user_nick)), '^\\s+|\\s+$', '', 'g') AS look FROM valid_chat
)
SELECT look, user_nick, user_id, min(chat_now) AS first_ms, max(chat_now) AS last_ms FROM looks
WHERE look IN (SELECT look FROM looks GROUP BY look
               HAVING count(DISTINCT user_nick) > 1 AND count(DISTINCT user_id) > 1)
GROUP BY look, user_nick, user_id
"""

CHAT_WORD_SEARCH_SQL = with_(VALID_CHAT) + """
, asked AS (
  SELECT search, regexp_extract_all(lower(nfc_normalize(search)), '[\\p{L}\\p{N}]+') AS words
  FROM (SELECT unnest(['노래 한 곡', 'CLIP it!', '감사해요 풍선', '방송', '없는단어']) AS search)
), said AS (SELECT *, regexp_extract_all(lower(nfc_normalize(chat_text)), '[\\p{L}\\p{N}]+') AS spoken FROM valid_chat)
SELECT search, file_name, line_no, bj_id, b_start_time, user_id, user_nick, chat_now, chat_text
FROM said JOIN asked ON len(words) > 0 AND list_has_all(spoken, words)
"""

AUDIENCE_FLOW_SQL = with_(VALID_CHAT) + """
, steps AS (
  SELECT user_id, bj_id AS to_bj_id, lag(bj_id) OVER (PARTITION BY user_id ORDER BY chat_now, bj_id) AS from_bj_id
  FROM valid_chat
)
SELECT from_bj_id, to_bj_id, count(*) AS n_moves, count(DISTINCT user_id) AS n_viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bj_id) AS share
FROM steps WHERE from_bj_id != to_bj_id GROUP BY from_bj_id, to_bj_id
"""

GIFT_SENDER_TRANSCRIPTS_SQL = with_(VALID_GIFT) + """
SELECT user_nick AS userNick, user_id AS userId, b_start_time AS bStartTime,
       string_agg(CAST(balloon_num AS VARCHAR), ', ' ORDER BY now_time, file_name, line_no) AS transcript
FROM valid_gift WHERE user_nick IN (SELECT user_nick FROM nick_queries) GROUP BY ALL
"""

GIFT_SETTLEMENT_SQL = with_(VALID_GIFT) + """
, paid AS (
  SELECT l.bj_id, any_value(v.balloon_num) AS balloon_num, any_value(v.now_time) AS now_time,
         date_trunc('week', min(strptime(regexp_extract(l.file_name, '_([0-9]{10})\\.[^/]*$', 1), '%Y%m%d%H'))) AS week
  FROM gift_log l JOIN valid_gift v ON v.file_name = l.file_name AND v.line_no = l.line_no
  GROUP BY l.bj_id, l.bj_name, l.b_title, l.b_start_time, l.all_viewer, l.pc_viewer, l.mobile_viewer, l.relay_viewer,
           l.total_viewer, l.user_id, l.login_index, l.user_nick, l.balloon_num, l.now_time, l.version, l.up_count
)
SELECT bj_id, CAST(week AS DATE) AS week, count(*) AS n_gifts, CAST(sum(balloon_num) AS BIGINT) AS balloons,
       count(*) FILTER (now_time < epoch_ms(week)) AS late_gifts,
       CAST(coalesce(sum(balloon_num) FILTER (now_time < epoch_ms(week)), 0) AS BIGINT) AS late_balloons
FROM paid GROUP BY ALL
"""

ORACLES = {
    "audience_flow": AUDIENCE_FLOW_SQL,
    "gift_sender_transcripts": GIFT_SENDER_TRANSCRIPTS_SQL,
    "gift_settlement": GIFT_SETTLEMENT_SQL,
    "chat_word_search": CHAT_WORD_SEARCH_SQL,
    "log_store_rebuild": LOG_STORE_REBUILD_SQL,
    "viewer_data_erasure": VIEWER_DATA_ERASURE_SQL,
    "chat_quarantine_replay": CHAT_QUARANTINE_REPLAY_SQL,
    "broadcast_watch_time": BROADCAST_WATCH_TIME_SQL,
    "broadcast_keywords": BROADCAST_KEYWORDS_SQL,
    "lookalike_nicknames": LOOKALIKE_NICKNAMES_SQL,
    "viewer_return_rate": VIEWER_RETURN_RATE_SQL,
    "gift_bursts": GIFT_BURSTS_SQL,
    "nick_changes_per_broadcast": NICK_CHANGES_PER_BROADCAST_SQL,
    "gift_senders_by_nick": GIFT_SENDERS_BY_NICK_SQL,
    "viewer_first_gift_delay": VIEWER_FIRST_GIFT_DELAY_SQL,
    "gift_sender_lookup": GIFT_SENDER_LOOKUP_SQL,
    "chats_near_gifts": CHATS_NEAR_GIFTS_SQL,
    "chats_after_gift_unbounded": CHATS_AFTER_GIFT_UNBOUNDED_SQL,
    "film_title_token_search": FILM_TITLE_TOKEN_SEARCH_SQL,
    "film_title_exact_search": FILM_TITLE_EXACT_SEARCH_SQL,
    "messages_while_nick": MESSAGES_WHILE_NICK_SQL,
    "stored_nick_lookup": MESSAGES_WHILE_NICK_SQL,
    "messages_while_nick_closed": MESSAGES_WHILE_NICK_CLOSED_SQL,
    "messages_by_nick": MESSAGES_BY_NICK_SQL,
    "nick_transcripts": NICK_TRANSCRIPTS_SQL,
    "nick_first_messages": NICK_FIRST_MESSAGES_SQL,
    "nick_query_results": NICK_QUERY_RESULTS_SQL,
    "nick_index_lookup": NICK_INDEX_LOOKUP_SQL,
    "nick_last_seen": NICK_LAST_SEEN_SQL,
    "shared_nicknames": SHARED_NICKNAMES_SQL,
    "broadcast_summary": BROADCAST_SUMMARY_SQL,
    "top_gift_senders": TOP_GIFT_SENDERS_SQL,
    "daily_broadcaster_gifts": DAILY_BROADCASTER_GIFTS_SQL,
    "peak_chat_minute": PEAK_CHAT_MINUTE_SQL,
    "gift_conversion": GIFT_CONVERSION_SQL,
    "gift_reply_delay": GIFT_REPLY_DELAY_SQL,
    "viewer_loyalty": VIEWER_LOYALTY_SQL,
    "viewer_chat_sessions": VIEWER_CHAT_SESSIONS_SQL,
    "nick_spans": NICK_SPANS_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "chat_line_dedup": CHAT_LINE_DEDUP_SQL,
    "field_value_counts": FIELD_VALUE_COUNTS_SQL,
    "chat_log_ingest": INGEST_CHAT_SQL,
    "chat_log_quarantine": QUARANTINE_CHAT_SQL,
    "gift_log_ingest": INGEST_GIFT_SQL,
    "gift_log_quarantine": QUARANTINE_GIFT_SQL,
    "chat_cells_load": CHAT_CELLS_SQL,
    "gift_cells_load": GIFT_CELLS_SQL,
    "gift_cell_totals": GIFT_CELL_TOTALS_SQL,
    "gift_cell_conflicts": GIFT_CELL_CONFLICTS_SQL,
    "cell_family_counts": CELL_FAMILY_COUNTS_SQL,
    "concat_messages": CONCAT_MESSAGES_SQL,
    "chat_export": CHAT_EXPORT_SQL,
    "gift_export": GIFT_EXPORT_SQL,
    "cell_bucket_layout": CELL_BUCKET_LAYOUT_SQL,
    "cell_keys_local_time": CELL_KEYS_LOCAL_TIME_SQL,
    "cell_table_create_once": CHAT_CELLS_SQL,
    "cell_partition_reload": CHAT_CELLS_SQL,
    "chat_family_view": CHAT_FAMILY_VIEW_SQL,
    "gift_family_view": GIFT_FAMILY_VIEW_SQL,
    "family_view_flatten": FAMILY_VIEW_FLATTEN_SQL,
    "viewer_column_view": VIEWER_COLUMN_VIEW_SQL,
    "named_viewer_columns": NAMED_VIEWER_COLUMNS_SQL,
    "viewer_chats_between": VIEWER_CHATS_BETWEEN_SQL,
    "viewer_chats_at_second": VIEWER_CHATS_AT_SECOND_SQL,
    "row_viewer_lists": ROW_VIEWER_LISTS_SQL,
    "viewer_activity_types": VIEWER_ACTIVITY_TYPES_SQL,
    "viewer_payload_union": VIEWER_PAYLOAD_UNION_SQL,
    "viewer_gift_snapshot": VIEWER_GIFT_SNAPSHOT_SQL,
    "viewer_column_avro_copy": VIEWER_COLUMN_VIEW_SQL,
    "next_message": NEXT_MESSAGE_SQL,
    "first_cell_per_row": FIRST_CELL_PER_ROW_SQL,
    "viewer_scan_head": VIEWER_SCAN_HEAD_SQL,
}
