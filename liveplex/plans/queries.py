"""Named queries over a folder of log tables.

Each function takes a SparkSession and a folder holding ``chat_log``,
``gift_log``, ``films`` and ``nick_queries`` as Parquet, and returns a
DataFrame. They compose the operators of :mod:`liveplex.operators` into the
plans a data team runs: loads, exports, index builds and lookups, views and
reports. Sinks write under a fresh folder of the shared checkpoint root and
return what they read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveplex.functions.keys import local_wall_time
from liveplex.operators import activity as A
from liveplex.operators import audience as AU
from liveplex.operators import cells as C
from liveplex.operators import learning as ML
from liveplex.operators import nicknames as N
from liveplex.operators import search as S
from liveplex.operators import suggestions as SG
from liveplex.operators import timejoins as T
from liveplex.operators import views as V
from liveplex.operators import words as W
from liveplex.plans import jobs as J
from liveplex.plans import search as SE
from liveplex.plans import store as ST
from liveplex.session import ensure_checkpoint_dir
from liveplex.sources import logs as L


# ---------------------------------------------------------------------------
# Table access
# ---------------------------------------------------------------------------

def chat_log(spark: SparkSession, base: str) -> DataFrame:
    return L.read_chat_log(spark, f"{base}/chat_log.parquet")


def gift_log(spark: SparkSession, base: str) -> DataFrame:
    return L.read_gift_log(spark, f"{base}/gift_log.parquet")


def nick_queries(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/nick_queries.parquet")


def films(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/films.parquet")


def chats(spark: SparkSession, base: str) -> DataFrame:
    """Valid chat events of the folder's chat log."""
    return L.chat_events(chat_log(spark, base))


def gifts(spark: SparkSession, base: str) -> DataFrame:
    """Valid gift events of the folder's gift log."""
    return L.gift_events(gift_log(spark, base))


# ---------------------------------------------------------------------------
# Nickname index and lookups
# ---------------------------------------------------------------------------

def _hits(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Valid chat events and the index rows of the asked nicknames.

    The hits are a small table derived from a full scan and used more than
    once per lookup, so they are materialized once in the checkpoint folder
    instead of being recomputed (and the scan repeated) for each use.
    """
    events = chats(spark, base)
    nicks = N.asked_nicknames(nick_queries(spark, base))
    asked_lines = events.join(nicks.withColumnRenamed("userNick", "user_nick"),
                              "user_nick", "left_semi")
    ensure_checkpoint_dir(spark)
    return events, N.nick_index(asked_lines).checkpoint(eager=True)


def messages_while_nick(spark: SparkSession, base: str) -> DataFrame:
    """Asked nicknames to index hits to the messages said while each was in use."""
    events, hits = _hits(spark, base)
    return N.hit_messages(events, hits, "half_open_seconds")


def messages_while_nick_closed(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`messages_while_nick` with inclusive ms bounds and every message."""
    events, hits = _hits(spark, base)
    return N.hit_messages(events, hits, "closed", messages="all")


def messages_by_nick(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the viewers who used an asked nickname, in those broadcasts."""
    events, hits = _hits(spark, base)
    return N.hit_messages(events, hits, None)


def nick_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """One transcript line per asked nickname and index hit."""
    events, hits = _hits(spark, base)
    return N.transcripts_from(hits, N.hit_messages(events, hits, "half_open_seconds"))


def nick_first_messages(spark: SparkSession, base: str) -> DataFrame:
    """First three messages per asked nickname, by viewer id and key."""
    return N.nick_first_messages(messages_by_nick(spark, base), 3)


def nick_query_results(spark: SparkSession, base: str) -> DataFrame:
    """Per moderator question: viewers, broadcasts and messages of the nickname."""
    events, hits = _hits(spark, base)
    while_nick = N.hit_messages(events, hits, "half_open_seconds")
    return N.nick_query_results(nick_queries(spark, base), hits, while_nick)


def nick_index_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Index entries for each question."""
    _, hits = _hits(spark, base)
    return N.index_lookup(hits, nick_queries(spark, base))


def stored_nick_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Store index and cells once, then answer the asked nicknames from them alone."""
    store = _scratch(spark, "nick-store")
    J.build_nick_store(spark, chat_log(spark, base), store)
    return J.lookup_nicks(spark, store, N.asked_nicknames(nick_queries(spark, base)))


def nick_last_seen(spark: SparkSession, base: str) -> DataFrame:
    return N.nick_last_seen(chats(spark, base))


def shared_nicknames(spark: SparkSession, base: str) -> DataFrame:
    return N.shared_nicknames(chats(spark, base))


# ---------------------------------------------------------------------------
# Activity reports
# ---------------------------------------------------------------------------

def broadcast_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.broadcast_summary(chats(spark, base), gifts(spark, base))


def top_gift_senders(spark: SparkSession, base: str) -> DataFrame:
    return A.top_gift_senders(gifts(spark, base), 10)


def daily_broadcaster_gifts(spark: SparkSession, base: str) -> DataFrame:
    return A.daily_broadcaster_gifts(gifts(spark, base))


def peak_chat_minute(spark: SparkSession, base: str) -> DataFrame:
    return A.peak_chat_minute(chats(spark, base))


def gift_conversion(spark: SparkSession, base: str) -> DataFrame:
    return A.gift_conversion(chats(spark, base), gifts(spark, base))


def gift_reply_delay(spark: SparkSession, base: str) -> DataFrame:
    return A.gift_reply_delay(chats(spark, base), gifts(spark, base))


def viewer_loyalty(spark: SparkSession, base: str) -> DataFrame:
    return A.viewer_loyalty(chats(spark, base))


def viewer_chat_sessions(spark: SparkSession, base: str) -> DataFrame:
    return A.viewer_chat_sessions(chats(spark, base))


def nick_spans(spark: SparkSession, base: str) -> DataFrame:
    return A.nick_spans(chats(spark, base))


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_lines(chats(spark, base))


def chat_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    return A.chat_line_dedup(chat_log(spark, base))


def field_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.field_value_counts(chat_log(spark, base))


# ---------------------------------------------------------------------------
# Ingest, cell loads and exports
# ---------------------------------------------------------------------------

def _scratch(spark: SparkSession, name: str) -> str:
    from liveplex.session import work_dir
    return work_dir(spark, name)


def chat_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed chat events, written as Parquet beside the quarantine and read back."""
    return J.ingest_chats(spark, chat_log(spark, base), _scratch(spark, "chat-ingest"))


def chat_log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    out = _scratch(spark, "chat-ingest")
    J.ingest_chats(spark, chat_log(spark, base), out)
    return L.read_quarantine(spark, out)


def gift_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    return J.ingest_gifts(spark, gift_log(spark, base), _scratch(spark, "gift-ingest"))


def gift_log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    out = _scratch(spark, "gift-ingest")
    J.ingest_gifts(spark, gift_log(spark, base), out)
    return L.read_quarantine(spark, out)


def chat_cells_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the chat log into a cell table partitioned by family; read it back."""
    return J.load_chat_cells(spark, chat_log(spark, base), _scratch(spark, "chat-cells"))


def gift_cells_load(spark: SparkSession, base: str) -> DataFrame:
    return J.load_gift_cells(spark, gift_log(spark, base), _scratch(spark, "gift-cells"))


def chat_cells(spark: SparkSession, base: str, buckets: int = 1) -> DataFrame:
    """Chat cells computed from the folder's chat log (not persisted)."""
    return C.chat_cells(chats(spark, base), buckets)


def gift_cells(spark: SparkSession, base: str, buckets: int = 1) -> DataFrame:
    return C.gift_cells(gifts(spark, base), buckets)


def gift_cell_totals(spark: SparkSession, base: str) -> DataFrame:
    return C.gift_cell_totals(gifts(spark, base))


def gift_cell_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return C.gift_cell_conflicts(gifts(spark, base))


def cell_family_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.family_counts(chat_cells(spark, base))


def concat_messages(spark: SparkSession, base: str) -> DataFrame:
    return C.concat_messages(chat_cells(spark, base))


def chat_export(spark: SparkSession, base: str) -> DataFrame:
    return J.export_chats(spark, chat_log(spark, base), _scratch(spark, "chat-export"))


def gift_export(spark: SparkSession, base: str) -> DataFrame:
    return J.export_gifts(spark, gift_log(spark, base), _scratch(spark, "gift-export"))


def cell_bucket_layout(spark: SparkSession, base: str, buckets: int = 12) -> DataFrame:
    """Cells laid out one partition per salt bucket; one report row per bucket."""
    out = _scratch(spark, "bucket-layout")
    laid_out = C.cluster_cells(chat_cells(spark, base, buckets), buckets)
    laid_out.write.parquet(f"{out}/cells")
    return C.bucket_layout_report(spark.read.schema(laid_out.schema).parquet(f"{out}/cells"))


def cell_keys_local_time(spark: SparkSession, base: str, buckets: int = 5,
                         tz: str = "Asia/Seoul") -> DataFrame:
    """Salted row keys of every broadcaster millisecond, key time in ``tz``."""
    from liveplex.functions.keys import key_time, row_key, salt_bucket
    ms = (chats(spark, base).select("bj_id", F.col("b_start_time").cast("string").alias("family"),
                                    F.col("chat_now").alias("ts")).distinct())
    bucket = salt_bucket("bj_id", "family", buckets)
    return ms.select("bj_id", "family", "ts", bucket.alias("bucket"),
                     row_key(bucket, "bj_id", key_time("ts", tz)).alias("key"))


def cell_table_create_once(spark: SparkSession, base: str) -> DataFrame:
    """Create the managed cell table; a second create must fail and change nothing."""
    from liveplex.plans import tables as TB
    root = _scratch(spark, "cell-db")
    db = "liveplex_cells_" + root.rsplit("-", 1)[-1]
    TB.fresh_database(spark, db, root)
    cells = chat_cells(spark, base)
    TB.create_cell_table(cells, f"{db}.chat_cells")
    try:
        TB.create_cell_table(cells, f"{db}.chat_cells")
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError("creating an existing cell table did not fail")
    return spark.table(f"{db}.chat_cells").select(*C.CHAT_CELL_COLUMNS)


def first_family_day(spark: SparkSession, base: str) -> str:
    """The UTC day of the earliest broadcast start (a reload parameter)."""
    row = (chats(spark, base).agg(F.min("b_start_time").alias("s"))
           .select(F.date_format(F.to_date(local_wall_time("s")), "yyyy-MM-dd")).first())
    return row[0]


def cell_partition_reload(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Full load, then reload only the families whose broadcast started on ``day``."""
    from liveplex.plans import tables as TB
    day = day or first_family_day(spark, base)
    out = _scratch(spark, "chat-cells-reload")
    J.load_chat_cells(spark, chat_log(spark, base), out)
    reload = chat_cells(spark, base).where(TB.family_of_day(day))
    TB.reload_families(reload, f"{out}/cells")
    return TB.read_chat_cells(spark, f"{out}/cells")


def nick_index_build(spark: SparkSession, base: str) -> DataFrame:
    return J.build_nick_index(spark, chat_log(spark, base), _scratch(spark, "nick-index"))


def gift_sender_index_build(spark: SparkSession, base: str) -> DataFrame:
    return J.build_gift_sender_index(spark, gift_log(spark, base), _scratch(spark, "gift-index"))


PURGE_CUTOFF_MS = 1773619200000  # 2026-03-16T00:00:00Z


def nick_index_purge(spark: SparkSession, base: str, cutoff_ms: int = PURGE_CUTOFF_MS) -> DataFrame:
    """Build the index, then rewrite it without broadcasts started before the cutoff."""
    out = _scratch(spark, "nick-index")
    index = J.build_nick_index(spark, chat_log(spark, base), f"{out}/v1")
    J.write_index(N.purge_index(index, cutoff_ms), f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


# ---------------------------------------------------------------------------
# The store of all cells and indexes
# ---------------------------------------------------------------------------

def _new_store(spark: SparkSession, base: str) -> str:
    store = _scratch(spark, "log-store")
    ST.rebuild(spark, store, chat_log(spark, base), gift_log(spark, base))
    return store


def log_store_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Load both logs into a store and list its tables with their rows."""
    return ST.contents(spark, _new_store(spark, base))


SHARED_NICK = "별빛수호자"


def viewer_data_erasure(spark: SparkSession, base: str, nick: str = SHARED_NICK) -> DataFrame:
    """Erase every viewer who ever used ``nick`` from a store; rows before, erased and after per table."""
    store = _new_store(spark, base)
    users = ST.read_table(spark, store, "nick_index").where(F.col("userNick") == nick)
    return ST.erase_viewers(spark, store, users.select(F.col("userId").alias("user_id")))


def chat_quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """Repair the store's quarantined chat lines and load them; returns the repaired lines."""
    return ST.replay_quarantine(spark, _new_store(spark, base))


# ---------------------------------------------------------------------------
# Views
# ---------------------------------------------------------------------------

def busiest_viewer(cells: DataFrame) -> tuple[str, str]:
    """(family, qualifier) with most cells, ties by family then qualifier; empty texts without cells."""
    row = (cells.groupBy("family", "qualifier").count()
           .orderBy(F.col("count").desc(), "family", "qualifier").first())
    return (row["family"], row["qualifier"]) if row else ("", "")


def chosen_viewer(cells: DataFrame, family: str | None, viewer: str | None) -> tuple[str, str]:
    """The given broadcast and viewer; what isn't given is the busiest one."""
    if family is not None and viewer is not None:
        return family, viewer
    if family is not None:
        cells = cells.where(F.col("family") == family)
    if viewer is not None:
        cells = cells.where(F.col("qualifier") == viewer)
    return busiest_viewer(cells)


def chat_family_view(spark: SparkSession, base: str) -> DataFrame:
    return V.register_view(V.chat_family_view(chat_cells(spark, base)), "chat_family")


def gift_family_view(spark: SparkSession, base: str) -> DataFrame:
    return V.register_view(V.gift_family_view(gift_cells(spark, base)), "star_family")


def family_view_flatten(spark: SparkSession, base: str) -> DataFrame:
    return V.flatten_family_view(V.chat_family_view(chat_cells(spark, base)))


def viewer_column_view(spark: SparkSession, base: str, family: str | None = None,
                       viewer: str | None = None) -> DataFrame:
    cells = chat_cells(spark, base)
    family, viewer = chosen_viewer(cells, family, viewer)
    return V.register_view(V.column_view(cells, family, viewer), "viewer_chat_column")


def named_viewer_columns(spark: SparkSession, base: str, family: str | None = None,
                         viewer: str | None = None, other: str | None = None) -> DataFrame:
    """Two viewers' messages side by side; by default the two busiest of the broadcast."""
    cells = chat_cells(spark, base)
    family, first = chosen_viewer(cells, family, viewer)
    if other is None:
        _, other = busiest_viewer(cells.where((F.col("family") == family) & (F.col("qualifier") != first)))
    return V.named_viewer_columns(cells, family, first, other)


def _first_second(cells: DataFrame, family: str, viewer: str) -> int:
    return V.viewer_cells(cells, family, viewer).agg(F.min(F.floor(F.col("ts") / 1000))).first()[0] or 0


def viewer_chats_between(spark: SparkSession, base: str, family: str | None = None,
                         viewer: str | None = None) -> DataFrame:
    cells = chat_cells(spark, base)
    family, viewer = chosen_viewer(cells, family, viewer)
    lo = _first_second(cells, family, viewer)
    return V.between_seconds(cells, family, viewer, lo, lo + 3600)


def viewer_chats_at_second(spark: SparkSession, base: str, family: str | None = None,
                           viewer: str | None = None) -> DataFrame:
    cells = chat_cells(spark, base)
    family, viewer = chosen_viewer(cells, family, viewer)
    return V.at_second(cells, family, viewer, _first_second(cells, family, viewer))


def row_viewer_lists(spark: SparkSession, base: str) -> DataFrame:
    return V.row_viewer_lists(gift_cells(spark, base))


def viewer_activity_types(spark: SparkSession, base: str, family: str | None = None,
                          viewer: str | None = None) -> DataFrame:
    gcells = gift_cells(spark, base)
    family, viewer = chosen_viewer(gcells, family, viewer)
    return V.activity_types(gcells, chat_cells(spark, base), family, viewer)


def viewer_payload_union(spark: SparkSession, base: str, family: str | None = None,
                         viewer: str | None = None) -> DataFrame:
    gcells = gift_cells(spark, base)
    family, viewer = chosen_viewer(gcells, family, viewer)
    return V.payload_union(gcells, chat_cells(spark, base), family, viewer)


def viewer_gift_snapshot(spark: SparkSession, base: str, family: str | None = None,
                         viewer: str | None = None) -> DataFrame:
    """CTAS of one viewer's raw gift payloads into a new managed table."""
    from liveplex.plans import tables as TB
    gcells = gift_cells(spark, base)
    family, viewer = chosen_viewer(gcells, family, viewer)
    root = _scratch(spark, "gift-db")
    db = "liveplex_gifts_" + root.rsplit("-", 1)[-1]
    TB.fresh_database(spark, db, root)
    TB.materialize(V.gift_snapshot(gcells, family, viewer), f"{db}.viewer_star")
    return spark.table(f"{db}.viewer_star")


def viewer_column_avro_copy(spark: SparkSession, base: str, family: str | None = None,
                            viewer: str | None = None) -> DataFrame:
    """Insert one viewer's column view into an external Avro table; read it back."""
    from liveplex.plans import tables as TB
    cells = chat_cells(spark, base)
    family, viewer = chosen_viewer(cells, family, viewer)
    root = _scratch(spark, "avro")
    name = "liveplex_chat_avro_" + root.rsplit("-", 1)[-1]
    TB.create_external_table(spark, name, "key STRING, chat STRING, ts TIMESTAMP",
                             f"{root}/data", "avro")
    TB.insert_into(V.column_view(cells, family, viewer), name)
    return spark.table(name)


def next_message(spark: SparkSession, base: str) -> DataFrame:
    return V.next_message(chat_cells(spark, base))


def first_cell_per_row(spark: SparkSession, base: str) -> DataFrame:
    return V.first_cell_per_row(chat_cells(spark, base))


def viewer_scan_head(spark: SparkSession, base: str, n: int = 10, family: str | None = None,
                     viewer: str | None = None) -> DataFrame:
    cells = chat_cells(spark, base)
    family, viewer = chosen_viewer(cells, family, viewer)
    return V.scan_head(cells, family, viewer, n)


def cell_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return V.preview(chat_cells(spark, base), n)


def sql_over_views(spark: SparkSession, base: str) -> DataFrame:
    """Register the chat and gift family views and run parameterised SQL over them.

    Example: per broadcast, rows where some viewer chatted and the number of
    gift rows at or above a bound amount.
    """
    V.register_view(V.chat_family_view(chat_cells(spark, base)), "chat_family")
    V.register_view(V.gift_family_view(gift_cells(spark, base)), "star_family")
    text = """
        SELECT family, coalesce(chat_rows, 0) AS chat_rows, coalesce(big_gift_rows, 0) AS big_gift_rows
        FROM (SELECT family, count(*) AS chat_rows FROM chat_family
              WHERE size(chat) >= :min_viewers GROUP BY family)
        FULL JOIN (SELECT family, count(*) AS big_gift_rows FROM star_family
                   WHERE exists(map_values(star), a -> a >= :min_amount) GROUP BY family)
        USING (family)
    """
    return V.run_sql(spark, text, min_amount=100, min_viewers=1)


# ---------------------------------------------------------------------------
# Payload conversion
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Time-proximity joins and film search
# ---------------------------------------------------------------------------

def chats_near_gifts(spark: SparkSession, base: str) -> DataFrame:
    """Each gift with the same viewer's chats in the broadcast within 20 s either side."""
    return T.chats_near_gifts(C.chat_cells(chats(spark, base), with_bj_id=True),
                              C.gift_cells(gifts(spark, base), with_bj_id=True), 20, 20)


def chats_after_gift_unbounded(spark: SparkSession, base: str, family: str | None = None,
                               viewer: str | None = None) -> DataFrame:
    """For one viewer in one broadcast, chats at or after 20 s before each gift."""
    gcells = gift_cells(spark, base)
    family, viewer = chosen_viewer(gcells, family, viewer)
    return T.chats_after_gifts(V.viewer_cells(chat_cells(spark, base), family, viewer),
                               V.viewer_cells(gcells, family, viewer), 20)


SEARCH_TERM = "Big"


def film_title_token_search(spark: SparkSession, base: str, term: str = SEARCH_TERM) -> DataFrame:
    return S.search(films(spark, base), "name", term, "token").select("film_id", "name")


def film_title_exact_search(spark: SparkSession, base: str, term: str = SEARCH_TERM) -> DataFrame:
    return S.search(films(spark, base), "name", term, "exact").select("film_id", "name")


# ---------------------------------------------------------------------------
# Sketches, graphs and models
# ---------------------------------------------------------------------------


def gift_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    return ML.gift_propensity(chats(spark, base), gifts(spark, base))


def viewer_segments(spark: SparkSession, base: str) -> DataFrame:
    return ML.viewer_segments(chats(spark, base), gifts(spark, base))


def gift_sender_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Gift sender index entries for each asked nickname (exact match).

    The gift-side counterpart of :func:`nick_index_lookup`: which viewers sent
    gifts under an asked nickname, and in which broadcasts.
    """
    nicks = N.asked_nicknames(nick_queries(spark, base)).withColumnRenamed("userNick", "user_nick")
    senders = N.gift_sender_index(gifts(spark, base).join(nicks, "user_nick", "left_semi"))
    return (nick_queries(spark, base).select("query_id", F.col("user_nick").alias("userNick"))
            .join(senders.drop("id"), "userNick")
            .select("query_id", "userId", "userNick", "bStartTime"))


def gift_senders_by_nick(spark: SparkSession, base: str) -> DataFrame:
    """For each asked nickname, every gift cell of the viewers who gifted under it there."""
    nicks = N.asked_nicknames(nick_queries(spark, base)).withColumnRenamed("userNick", "user_nick")
    events = gifts(spark, base)
    ensure_checkpoint_dir(spark)
    senders = N.gift_sender_index(events.join(nicks, "user_nick", "left_semi")).checkpoint(eager=True)
    # Only the senders' lines are grouped into cells.
    asked = senders.select(F.col("userId").alias("user_id"), F.col("bStartTime").alias("b_start_time"))
    cells = C.gift_cells(events.join(asked, ["user_id", "b_start_time"], "left_semi"))
    return N.gift_cells_of_senders(cells, senders)


def viewer_first_gift_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per broadcast and viewer, how long after their first chat line they first gifted."""
    return A.first_gift_delay(chats(spark, base), gifts(spark, base))


def nick_changes_per_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Per broadcast, how many chatters changed nickname during it and how often."""
    return A.nick_changes_per_broadcast(chats(spark, base))


def gift_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Per broadcast, minutes with at least three times its median minute of balloons."""
    return A.gift_bursts(gifts(spark, base), 3.0)


def viewer_return_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per broadcast, the share of its chatters who chat in the broadcaster's next broadcast."""
    return A.viewer_return_rate(chats(spark, base))


def broadcast_watch_time(spark: SparkSession, base: str) -> DataFrame:
    """Per broadcast, peak and average viewers and hours watched, from the counts in both logs."""
    return AU.watch_time(AU.viewer_readings(chat_log(spark, base), gift_log(spark, base)))


def broadcast_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Per broadcast, the ten words that set its chat apart, for tagging and finding recordings."""
    return W.broadcast_keywords(chats(spark, base), 10)


def lookalike_nicknames(spark: SparkSession, base: str) -> DataFrame:
    """Nicknames of different viewers that look the same but are written differently."""
    return N.lookalike_nicknames(chats(spark, base))


def audience_flow(spark: SparkSession, base: str) -> DataFrame:
    """Between which broadcasters chatters move, to find partners for joint shows."""
    return AU.audience_flow(chats(spark, base))


def gift_sender_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """Per asked nickname, viewer and broadcast, the gifts sent under it, in time order."""
    return N.gift_transcripts(gifts(spark, base), N.asked_nicknames(nick_queries(spark, base)))


def gift_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Weekly payout statements: every gift is paid once, in the week in which it first arrived."""
    return J.settle_gifts(spark, gift_log(spark, base), _scratch(spark, "settlement"))


def nick_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For asked nicknames that nobody used, the known ones closest to them."""
    return SG.nick_suggestions(chats(spark, base), N.asked_nicknames(nick_queries(spark, base)))


SEARCH_TEXTS = ["노래 한 곡", "CLIP it!", "감사해요 풍선", "방송", "없는단어"]


def chat_word_search(spark: SparkSession, base: str, texts: list[str] = SEARCH_TEXTS) -> DataFrame:
    """Store a word index of all chat, then find the messages that hold all words of each text."""
    store = _scratch(spark, "word-index")
    SE.build_word_index(chats(spark, base), store)
    return SE.search_chats(spark, store, texts)
