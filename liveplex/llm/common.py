"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveplex.session import ensure_checkpoint_dir, work_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A joined table is broadcast only when its measured content stays below this.
BROADCAST_BYTES = 32 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that no later step or
    lost executor has to compute it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if its measured size allows it.

    A larger table is returned as it is: Spark then shuffles both sides and
    splits partitions that are skewed.
    """
    width = F.length(F.to_json(F.struct(*df.columns))) + 64
    size = df.agg(F.sum(width.cast("long")).alias("size")).first()["size"]
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, as compressed Parquet: for tables with many rows."""
    path = work_dir(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
