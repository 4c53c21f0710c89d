"""Plan shape: pruning and pushdown reach the scan, no Python rows, no pair explosions."""

import pytest
from liveplex.operators import views as V
from liveplex.plans import jobs as J
from liveplex.plans import queries as Q
from liveplex.plans import tables as TB
from tests.logs import chat_log, gift_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_viewer_view_prunes_families_and_pushes_viewer(spark, data_dir, tmp_path):
    cells = J.load_chat_cells(spark, Q.chat_log(spark, f"{data_dir}/sf0.001"), str(tmp_path / "t"))
    family, viewer = Q.busiest_viewer(cells)
    view = V.between_seconds(TB.read_chat_cells(spark, str(tmp_path / "t/cells")), family, viewer,
                             0, 4_000_000_000)
    plan = _plan(view)
    assert "PartitionFilters: [isnotnull(family" in plan and family in plan
    pushed = plan.split("PushedFilters: [")[1]
    assert f"EqualTo(qualifier,{viewer})" in pushed and "GreaterThanOrEqual(ts," in pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(Q.nick_last_seen(spark, f"{data_dir}/sf0.001"))
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "bj_name" not in read_schema and "user_titles" not in read_schema


def test_time_joins_are_equi_joins(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for df in [Q.chats_near_gifts(spark, base), Q.chats_after_gift_unbounded(spark, base)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for name in ["top_gift_senders", "nick_first_messages"]:
        plan = _plan(getattr(Q, name)(spark, base))
        limits = [line for line in plan.split("\n") if "WindowGroupLimit" in line]
        assert any(line.rstrip().endswith("Partial") for line in limits), name


def test_lookup_narrows_lines_before_grouping(spark, data_dir):
    plan = _plan(Q.messages_while_nick(spark, f"{data_dir}/sf0.001"))
    aggregate_input = plan.split("HashAggregate")[-1]
    assert "Join" in aggregate_input


@pytest.mark.parametrize("name, logs", [
    ("nick_spans", 1), ("viewer_chat_sessions", 1), ("nick_changes_per_broadcast", 1),
    ("next_message", 1), ("gift_reply_delay", 2)])
def test_runs_and_next_rows_read_each_log_once(spark, data_dir, name, logs):
    df = getattr(Q, name)(spark, f"{data_dir}/sf0.001")
    assert df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == logs and "ReusedExchange" in final


def test_nickname_looks_are_computed_per_distinct_name(spark, data_dir):
    lines = _plan(Q.lookalike_nicknames(spark, f"{data_dir}/sf0.001")).split("\n")
    below = [under for line, under in zip(lines, lines[1:]) if "ArrowEvalPython" in line]
    assert below and all("HashAggregate" in line or "AQEShuffleRead" in line for line in below)
