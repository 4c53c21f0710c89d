"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; near copies differ in few of them. Seven
tables each compare only the bits of one mask. The masks are built from the
points of a small projective plane, which guarantees that any two fingerprints
that differ in at most two bits agree on all bits of at least one mask, so no
link is missed and nothing is left to chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveplex.llm.common import materialize

SHINGLE = 3
RADIUS = 2
SEED = 42
# A bucket with at most this many fingerprints is compared within one task.
BUCKET = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the shingles of ``text``, repeats included, as a signed 64-bit integer.

    A bit is set if it is set in over half the shingles' hashes. A text with fewer
    words than a shingle counts as one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def covering_masks(free: int) -> list[int]:
    """Seven masks of bits of ``free``: any two of its bits are both outside some mask.

    Bits are dealt to the seven nonzero vectors of three binary digits. Mask v
    holds the bits whose vector has an odd product with v. For two vectors there
    is always a v that is orthogonal to both.
    """
    bits = [b for b in range(64) if free >> b & 1]
    return [sum(1 << b for i, b in enumerate(bits) if (i % 7 + 1 & v).bit_count() % 2) for v in range(1, 8)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join exactly the fingerprints that a chain of near ones joins."""
    todo = values
    while len(todo):
        root, todo, edge = todo[0], todo[1:], todo[:1]
        while len(edge) and len(todo):
            near = np.zeros(len(todo), bool)
            for x in edge:
                near |= np.bitwise_count((todo ^ x).view(np.uint64)) <= radius
            edge, todo = todo[near], todo[~near]
            yield from ((int(x), int(root)) for x in edge)


def near_links(prints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints of ``prints``.

    They join two fingerprints if and only if a chain of steps of at most
    ``radius`` (2 or less) bits does. Buckets of more than ``bucket`` members are
    split by masks over the 28 or fewer bits in which their members can differ.
    Twelve bits at most stay free then, so no bucket has more than 4,096 members.
    """
    everything = (1 << 64) - 1
    first = covering_masks(everything)
    second = [[m | n for n in covering_masks(everything & ~m)] for m in first]
    tables = lambda masks: F.array(*(F.lit(_signed(m)) for m in masks))

    def keyed(rows: DataFrame, masks) -> DataFrame:
        return rows.select("print", F.explode(masks).alias("mask")).withColumn(
            "value", F.col("print").bitwiseAND(F.col("mask")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for row in batch.column(0) for x in _links(row.values.to_numpy(), radius)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = keyed(prints, tables(first))
    sizes = materialize(rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    gather = lambda x: x.groupBy("mask", "value").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")
    groups = gather(rows.join(sizes.where(F.col("n") <= bucket), ["mask", "value"], "left_semi"))
    large = sizes.where(F.col("n") > bucket)
    if not large.isEmpty():
        inner = F.create_map(*(x for m, n in zip(first, second) for x in (F.lit(_signed(m)), tables(n))))
        split = rows.join(large, ["mask", "value"], "left_semi").select("print", inner[F.col("mask")].alias("masks"))
        groups = groups.unionByName(gather(keyed(split, F.col("masks")).distinct()))
    return materialize(groups.select("prints").mapInArrow(compare, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for all nodes of links ``a``, ``b``.

    Large-star and small-star steps take turns: each node's larger, then smaller,
    neighbours move to its smallest neighbour, until only stars are left.
    """
    ordered = lambda x: x.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(ordered(links)), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = materialize(ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(ordered(small.unionByName(least.withColumnRenamed("low", "b"))))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to. Null and blank texts
    share the fingerprint zero. A null id is returned, but never names a component.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle))
    distinct = materialize(prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")))
    roots = components(near_links(distinct.select("print"), radius, bucket))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(names, "root").select(F.col("print").alias("fingerprint"), "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Of rows that share an id one stays. Rows without an id can't be told apart, so
    all of them stay.
    """
    found = near_duplicates(docs, doc_id, text, **options)
    kept = materialize(found.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct())
    named = docs.join(kept, docs[doc_id] == kept["_kept"], "left_semi").dropDuplicates([doc_id])
    return named.unionByName(docs.where(F.col(doc_id).isNull()))
