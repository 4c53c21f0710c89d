"""Mixing sources to target weights by repeating and sampling whole documents.

The mix has as many words as the corpus. Each source gets a share by its weight,
but no document may be used more often than ``MAX_REPEATS`` times; what a small
source can't fill goes to the others. Within a source every document gets the
whole copies that its target surely needs. The rest is a Pareto order sample of
fixed size in words: documents are ranked by random odds divided by inclusion
odds, and the first ones are taken until the words suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveplex.llm.common import WORD, if_small, materialize

MAX_REPEATS = 3
SEED = 17
# Ranks are narrowed down to one of CELLS cells, then to one of CELLS parts of it.
CELLS = 1024


def n_words(text: Column) -> Column:
    """The number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, for ``source`` in code point order, null last.

    ``sources`` has one row per source. Ranks come from range partitions and
    their sizes, so that no task has to hold all sources.
    """
    parts = materialize(sources.select("source").repartitionByRange(F.col("source").asc_nulls_last())
                        .withColumn("part", F.spark_partition_id()))
    before = (parts.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return parts.join(before, "part").select(
        "source", ((F.col("before") + rank - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from one row per source.

    Sources share the total by weight. A target stops at ``max_repeats`` times
    the source's size, and the excess is shared again until none is above.
    """
    joined = materialize(sizes.join(weights.withColumnRenamed("source", "_source"),
                                    F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    most = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        full = F.col("weight") * level > most
        left = joined.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        new = (left["all"] - (left["full"] or 0)) / left["weight"] if left["weight"] else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    target = F.least(F.col("weight") * level, most.cast("double"))
    return joined.select("source", F.col("source_size"), target.alias("target"))


def _rank(odds: Column, typical: Column, size: Column, key: Column) -> Column:
    """Position in the Pareto order, mapped to [0, 1): q / (1 + q) for the ratio q of odds.

    Inclusion odds are those of the source, tilted towards longer documents by
    the square root of size over the source's mean size, within 1/4 and 4.
    """
    u = (F.shiftrightunsigned(key, 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    tilt = F.least(F.lit(4.0), F.greatest(F.lit(0.25), F.sqrt(size / typical)))
    return u / (u + (1 - u) * odds * tilt)


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: whole ``copies`` for all, and the ``cut`` in the Pareto order
    up to which documents get one more.

    ``sized`` has ``source``, ``size`` and ``key`` (a random long that is the same
    in every run). Rows that agree in all three are taken or left together.
    """
    counted = sized.groupBy("source").agg(F.avg("size").alias("typical")).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + 1e-12)
    part = F.greatest(rate - whole, F.lit(0.0))
    plan = materialize(
        targets.join(counted, F.col("source").eqNullSafe(F.col("_source"))).select(
            "source", "source_size", "target", whole.cast("long").alias("copies"),
            (part / (1 - part)).alias("odds"), F.greatest("typical", F.lit(1.0)).alias("typical"),
            (F.col("target") - whole * F.col("source_size")).alias("missing"))
        .withColumn("source_id", F.xxhash64(F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("")))))
    ranked = materialize(_with_plan(sized.where("size > 0"), plan).where("odds > 0").select(
        "source_id", "size", "key", "missing",
        _rank(F.col("odds"), F.col("typical"), F.col("size"), F.col("key")).alias("rank")))

    def reached(rows: DataFrame, cell: Column) -> DataFrame:
        """The cell of each source in which its missing words are reached."""
        cells = rows.groupBy("source_id", "missing", cell.alias("cell")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source_id").orderBy("cell")
        cells = cells.withColumn("before", F.sum("words").over(order) - F.col("words"))
        return (cells.where("before <= missing").groupBy("source_id")
                .agg(F.max_by(F.struct("cell", "before"), "cell").alias("at"))
                .select("source_id", F.col("at.cell").alias("cell"), F.col("at.before").alias("before")))

    def inside(rows: DataFrame, found: DataFrame, cell: Column) -> DataFrame:
        found = if_small(materialize(found))
        return (rows.join(found, "source_id").where(cell == F.col("cell"))
                .withColumn("missing", F.col("missing") - F.col("before")).drop("cell", "before"))

    coarse = F.floor(F.col("rank") * CELLS)
    fine = F.floor(F.col("rank") * CELLS * CELLS)
    near = inside(ranked, reached(ranked, coarse), coarse)
    last = inside(near, reached(near, fine), fine)
    order = Window.partitionBy("source_id").orderBy("rank", "key")
    # The document that crosses the line is taken if that brings the sum nearer to it.
    taken = F.sum("size").over(order) - F.col("size") / 2 <= F.col("missing")
    cuts = (last.withColumn("taken", taken).groupBy("source_id").agg(
        F.max(F.when(F.col("taken"), F.col("rank"))).alias("cut"),
        (F.floor(F.min("rank") * CELLS * CELLS) / (CELLS * CELLS)).alias("floor")))
    # Without a document of the last cell, everything below the cell is taken.
    cuts = cuts.select("source_id", F.coalesce("cut", F.col("floor") - F.lit(1e-15)).alias("cut"))
    return materialize(plan.join(cuts, "source_id", "left").drop("missing"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan; a null source is a source, too."""
    plan = if_small(plan.drop("source"))
    key = F.xxhash64(F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("")))
    return rows.withColumn("source_id", key).join(plan, "source_id")


def _copies() -> Column:
    rank = _rank(F.col("odds"), F.col("typical"), F.col("size"), F.col("key"))
    more = (F.col("size") > 0) & (F.col("odds") > 0) & (rank <= F.col("cut"))
    return F.col("copies") + F.coalesce(more, F.lit(False)).cast("long")


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    key = F.xxhash64(F.col(doc_id), F.lit(SEED), F.when(F.col(doc_id).isNull(), F.col(text)))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                       n_words(F.col(text)).alias("size"), key.alias("key"))


def _plan(sized: DataFrame, weights: DataFrame | None, max_repeats: int) -> DataFrame:
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = cyclic_weights(sizes) if weights is None else weights
    return sampling_plan(sized, source_targets(sizes, weights, max_repeats))


def mix(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``.

    ``weights`` has ``source`` and ``weight`` (a null source is a source of its
    own) and defaults to ``cyclic_weights``. Documents without words get copies
    but add no words. The result depends only on ids and sizes, so reruns agree.
    """
    sized = materialize(_sized(docs, doc_id, text, source))
    plan = _plan(sized, weights, max_repeats)
    return _with_plan(sized, plan).select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS,
                    doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = whole.select(
        "doc", F.col("doc")[source].cast("string").alias("source"), n_words(F.col("doc")[text]).alias("size"),
        F.xxhash64(F.col("doc")[doc_id], F.lit(SEED),
                   F.when(F.col("doc")[doc_id].isNull(), F.col("doc")[text])).alias("key"))
    plan = _plan(materialize(_sized(docs, doc_id, text, source)), weights, max_repeats)
    copies = _with_plan(rows, plan).select("doc", _copies().cast("int").alias("copies")).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
