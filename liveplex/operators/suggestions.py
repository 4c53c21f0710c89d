"""Known nicknames that are spelled almost like one that nobody used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveplex.operators.nicknames import nick_look
from liveplex.session import ensure_checkpoint_dir


def _pieces(look: Column, size: Column, part: Column, parts: int, shift: Column | int = 0) -> Column:
    """Piece ``part`` of ``parts`` of a text of ``size`` code points, taken from ``look`` with its start moved by ``shift``."""
    start, end = (F.floor(at * size / parts).cast("int") for at in (part, part + 1))
    inside = (start + shift >= 0) & (end + shift <= F.length(look))
    return F.when(inside, F.substring(look, start + shift + 1, end - start))


def similar_looks(asked: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``asked``, ``look`` and ``distance`` of all pairs that at most ``most`` edits of a code point separate.

    Both tables have one distinct column, ``look``. An asked text is cut into
    ``most + 1`` pieces. Every edit spoils at most one, so a similar text holds one
    of them unchanged, moved by at most ``most`` places. Pairs meet by such a piece,
    and a known text has the same small number of pieces to offer, however long it is.
    """
    parts, moves = most + 1, 2 * most + 1
    number = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = (asked.select(F.col("look").alias("asked"), F.length("look").alias("size"), number(parts).alias("part"))
              .withColumn("piece", _pieces(F.col("asked"), F.col("size"), F.col("part"), parts)))
    sizes = F.sequence(F.greatest(F.length("look") - most, F.lit(0)), F.length("look") + most)
    offered = (known.select("look", F.explode(sizes).alias("size"))
               .select("look", "size", number(parts).alias("part"))
               .select("look", "size", "part", number(moves).alias("move"))
               .select("look", "size", "part", _pieces(F.col("look"), F.col("size"), F.col("part"), parts,
                                                       F.col("move") - most).alias("piece"))
               .where(F.col("piece").isNotNull()))
    return (offered.join(wanted, ["size", "part", "piece"])
            .withColumn("distance", F.levenshtein("asked", "look", most)).where("distance >= 0")
            .select("asked", "look", "distance").distinct())


def nick_suggestions(events: DataFrame, nicknames: DataFrame, most: int = 2) -> DataFrame:
    """For each of ``nicknames`` (column ``userNick``) that nobody used, the known ones closest to it.

    Nicknames are compared by how they look. All that share the smallest distance
    are returned, with their number of viewers and last use.
    """
    # A viewer's lines are merged first, so that a busy nickname is counted by many tasks.
    use = (events.groupBy("user_nick", "user_id").agg(F.max("chat_now").alias("last"))
           .groupBy(F.col("user_nick").alias("known_nick"))
           .agg(F.count(F.lit(1)).alias("n_users"), F.max("last").alias("last_seen")))
    # Stored, as several steps need it and the log shouldn't be read for each.
    ensure_checkpoint_dir(events.sparkSession)
    known = use.withColumn("look", nick_look("known_nick")).checkpoint(eager=True)
    asked = (nicknames.select(F.col("userNick").alias("asked_nick")).distinct()
             .join(known, F.col("asked_nick") == F.col("known_nick"), "left_anti")
             .withColumn("asked", nick_look("asked_nick")))
    pairs = similar_looks(asked.select(F.col("asked").alias("look")).distinct(), known.select("look").distinct(), most)
    closest = pairs.withColumn("least", F.min("distance").over(Window.partitionBy("asked"))).where("distance = least")
    return (asked.join(closest, "asked").join(known, "look")
            .select("asked_nick", "known_nick", "distance", "n_users", "last_seen"))
