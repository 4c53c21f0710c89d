"""Payout statements: what each broadcaster is owed for the gifts of a week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveplex.operators.activity import file_hour
from liveplex.sources.logs import GIFT_FIELDS, classify_gifts

WEEK_MS = 7 * 24 * 3_600_000
# Weeks start on Mondays; the first Monday after the epoch was its fifth day.
MONDAY_MS = 4 * 24 * 3_600_000


def arrived_gifts(raw: DataFrame) -> DataFrame:
    """Every valid gift once: ``bj_id``, ``balloon_num``, ``now_time`` and ``week_ms``, the week it arrived in.

    Lines with equal log fields are one gift, delivered more than once. It arrives
    with the earliest file, so a copy that comes later is not paid again.
    """
    parsed = ["b_start_time", "balloon_num", "now_time"]
    kept = raw.withColumns({f"_{name}": F.col(name) for name in parsed})
    valid = classify_gifts(kept).where(F.col("reason").isNull())
    fields = [f"_{name}" if name in parsed else name for name in GIFT_FIELDS]
    once = valid.groupBy(*fields).agg(
        F.min(file_hour()).alias("hour"), *(F.min(name).alias(name) for name in ("balloon_num", "now_time")))
    hour_ms = F.col("hour").cast("long") * 3_600_000
    return once.select("bj_id", "balloon_num", "now_time",
                       (hour_ms - F.pmod(hour_ms - MONDAY_MS, F.lit(WEEK_MS))).alias("week_ms"))


def weekly_statements(gifts: DataFrame) -> DataFrame:
    """Per broadcaster and week: gifts and balloons, and how many of them date from before the week."""
    late = F.col("now_time") < F.col("week_ms")
    balloons = F.col("balloon_num").cast("long")
    week = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week_ms") / 86_400_000).cast("int"))
    return (gifts.groupBy("bj_id", "week_ms")
            .agg(F.count(F.lit(1)).alias("n_gifts"), F.sum(balloons).alias("balloons"),
                 F.count_if(late).alias("late_gifts"),
                 F.sum(F.when(late, balloons).otherwise(0)).alias("late_balloons"))
            .select("bj_id", week.alias("week"), "n_gifts", "balloons", "late_gifts", "late_balloons"))
