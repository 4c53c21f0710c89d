"""Removing passages that occur more than once anywhere in a corpus, to the byte.

A passage is a string of ``LENGTH`` bytes. Equal passages have equal anchors: the
substring with the smallest hash among all substrings of ``GRAM`` bytes in them.
So the suffixes of the corpus are dealt to buckets by anchor, and only buckets
with several members need a suffix array. In a bucket's suffix order, sorted by
position where suffixes agree on ``LENGTH`` bytes, the previous and the next
neighbour tell whether a suffix has an earlier and a later match. This is the
longest-previous-factor test with the factor's length fixed.

Neighbouring suffixes with one anchor travel together as a block. Blocks with
equal texts are settled by counting; one of each kind goes to the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from liveplex.llm.common import stored
from liveplex.llm.tokens import batches

LENGTH, GRAM = 400, 100
# A bucket with more different blocks is settled by counting hashes of passages.
BUCKET = 4096
# Bytes of text in one suffix array.
CHUNK = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.empty((2, size), np.uint64)
    factors[0], factors[1] = _BASE, pow(_BASE, -1, 1 << 64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def blocks(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all passages of ``text``: hash, and first and last start of the passages that share it."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    power, inverse = _powers(1 << max(16, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * power[:len(text)], out=sums[1:])
    grams = (sums[gram:] - sums[:-gram]) * inverse[:len(text) - gram + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    # The low half holds the place, so the first of equal hashes is the smallest.
    ranked = grams & ~_LOW | np.arange(len(grams), dtype=np.uint64)
    window, count = length - gram + 1, len(text) - length + 1
    rows = np.full(-(-len(ranked) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(ranked)] = ranked
    rows = rows.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:count], ahead[window - 1:window - 1 + count]) & _LOW).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    return grams[place[first]].view(np.int64), first, np.append(first[1:], count) - 1


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """For each suffix of ``text`` (bytes), the rank of its first ``length`` bytes, by prefix doubling."""
    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        new = np.diff(keys[order], prepend=keys[order[:1]]) != 0
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.cumsum(new)
        return ranks

    def joined(ranks: np.ndarray, by: int) -> np.ndarray:
        after = np.zeros_like(ranks)
        after[:-by] = ranks[by:] + np.uint64(1)
        return ranked(ranks << np.uint64(32) | after)

    known = min(8, length)
    packed = np.zeros(len(text), np.uint64)
    for i in range(known):
        packed <<= np.uint64(8)
        packed[:len(text) - i] |= text[i:]
    ranks = ranked(packed)
    while known < length and known < len(text):
        by = min(known, length - known)
        ranks, known = joined(ranks, by), known + by
    return ranks


def matches(texts: list[bytes], buckets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all passages of ``texts``, in order: the text's number, and whether an
    earlier and a later passage of the same bucket is equal."""
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum(sizes) - sizes
    starts = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)[starts]
    order = np.lexsort((starts, ranks, buckets[owner]))
    same = (np.diff(ranks[order]) == 0) & (np.diff(buckets[owner[order]]) == 0)
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return owner, earlier, later


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def repeated_starts(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = True,
                    bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``sign`` and ``first``..``last``: starts of passages that occur elsewhere, too.

    ``docs`` has ``doc_id``, ``text`` and ``sign``, a hash of the text. With
    ``keep_first`` the first occurrence by (doc_id, sign, place) isn't listed.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {kind}, sign long"

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py().encode()
                anchors, first, last = blocks(text, length, gram)
                view = memoryview(text)
                kinds = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b + length]) for a, b in zip(first.tolist(), last.tolist())),
                                    np.uint64, len(first)).view(np.int64)
                found.append((np.full(len(first), i), anchors, kinds, first, last))
            rows, *rest = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("sign").take(pa.array(rows)),
                 *(pa.array(x) for x in rest[:2]), *(pa.array(x.astype(np.int32)) for x in rest[2:])],
                ["doc_id", "sign", "anchor", "kind", "first", "last"])

    every = stored(docs.select("doc_id", "sign", "text").mapInArrow(
        cut, f"{key}, anchor long, kind long, first int, last int"), "blocks")
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("kind").alias("a"), F.max("kind").alias("b"))
    # Stored first, so that Spark can split the join's partitions where an anchor is very common.
    shared = stored(shared.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "anchors")
    near = stored(every.join(shared, "anchor"), "shared-blocks")

    place = F.struct("doc_id", "sign", "first", "last")
    kinds = stored(near.groupBy("anchor", "kind", "mixed").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")), "kinds")
    copied = near.join(kinds.where("n > 1").select("anchor", "kind", "at"), ["anchor", "kind"])
    if keep_first:
        copied = copied.where(~place.eqNullSafe(F.col("at")))
    copied = copied.select("doc_id", "sign", "first", "last")

    # One block of each kind, with its text, for anchors that have several kinds.
    mixed = kinds.where("mixed").select("anchor", "at.*")
    sizes = stored(mixed.groupBy("anchor").agg((F.count(F.lit(1)) > bucket).alias("large")), "bucket-sizes")

    def slices(large: bool) -> DataFrame:
        asked = mixed.join(sizes.where(F.col("large") == large), "anchor").groupBy(
            F.col("doc_id").alias("_id"), F.col("sign").alias("_sign")).agg(
            F.collect_list(F.struct("anchor", "first", "last")).alias("asked"))
        same = docs["doc_id"].eqNullSafe(asked["_id"]) & (docs["sign"] == asked["_sign"])

        def take(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def rows() -> Iterator[tuple]:
                for batch in source:
                    for name, sign, text, parts in zip(*batch.columns):
                        name, sign, text = name.as_py(), sign.as_py(), text.as_py().encode()
                        for x in parts.as_py():
                            yield name, sign, x["anchor"], x["first"], text[x["first"]:x["last"] + length]
            yield from batches(rows(), arrow)

        return docs.join(asked, same).select("doc_id", "sign", "text", "asked").mapInArrow(
            take, f"{key}, anchor long, first int, text binary")

    def sort(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(rows: list[tuple]) -> Iterator[tuple]:
            owner, earlier, later = matches([r[4] for r in rows], np.array([r[2] for r in rows]), length)
            hit = earlier if keep_first else earlier | later
            ends = np.searchsorted(owner, np.arange(len(rows) + 1))
            for i in np.unique(owner[hit]).tolist():
                name, sign, _, first, _ = rows[i]
                yield from ((name, sign, first + a, first + b) for a, b in _runs(hit[ends[i]:ends[i + 1]]))

        def buckets() -> Iterator[tuple]:
            held, size = [], 0
            for row in (r for batch in source for r in zip(*(c.to_pylist() for c in batch.columns))):
                if held and row[:4] == held[-1][:4]:
                    continue  # the same block of a repeated row
                if size > CHUNK and row[2] != held[-1][2]:
                    yield from settled(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
            if held:
                yield from settled(held)
        yield from batches(buckets(), pa.schema([arrow.field(0), arrow.field(1), ("first", pa.int32()), ("last", pa.int32())]))

    def single(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches(
            ((name, sign, anchor, first + i, xxhash.xxh3_128_digest(text[i:i + length]))
             for batch in source for name, sign, anchor, first, text in zip(*(c.to_pylist() for c in batch.columns))
             for i in range(len(text) - length + 1)), arrow)

    arrow = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("sign", pa.int64()),
                       ("anchor", pa.int64()), ("first", pa.int32()), ("text", pa.binary())])
    found = slices(False).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "sign", "first").mapInArrow(
        sort, f"{key}, first int, last int").unionByName(copied)
    if not sizes.where("large").isEmpty():
        alone = stored(slices(True).mapInArrow(single, f"{key}, anchor long, first int, text binary"), "passages")
        spot = F.struct("doc_id", "sign", "first")
        twice = alone.groupBy("anchor", "text").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).where(
            ~F.col("a").eqNullSafe(F.col("b"))).drop("b")
        hits = alone.join(twice, ["anchor", "text"])
        hits = hits.where(~spot.eqNullSafe(F.col("a"))) if keep_first else hits
        found = found.unionByName(hits.select("doc_id", "sign", "first", F.col("first").alias("last")))
    return found


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = True,
                   bucket: int = BUCKET, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the bytes of passages that occur more than once.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (removed bytes, merged, as start and
    exclusive end) and ``kept`` (the other bytes). With ``keep_first`` the first
    occurrence of a passage stays; otherwise all go. Matches never cross documents.
    A null text is empty. Rows that repeat both id and text are treated alike.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"), F.xxhash64(content).alias("sign"))
    starts = repeated_starts(rows, length, gram, keep_first, bucket).groupBy(
        F.col("doc_id").alias("_id"), F.col("sign").alias("_sign")).agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("starts"))

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

        def rows() -> Iterator[tuple]:
            for batch in source:
                for name, text, found in zip(*batch.columns):
                    data, spans = text.as_py().encode(), []
                    for x in found.as_py() or ():
                        if spans and x["first"] <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], x["last"] + length)
                        else:
                            spans.append([x["first"], x["last"] + length])
                    edges = [0, *(e for s in spans for e in s), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    yield name.as_py(), len(data), [{"start": a, "end": b} for a, b in spans], kept
        yield from batches(rows(), pa.schema([("doc_id", to_arrow_type(kind)), ("n_bytes", pa.int64()),
                                              ("spans", pa.list_(span)), ("kept", pa.binary())]))

    kind = rows.schema["doc_id"].dataType
    same = rows["doc_id"].eqNullSafe(starts["_id"]) & (rows["sign"] == starts["_sign"])
    return rows.join(starts, same, "left").select("doc_id", "text", "starts").mapInArrow(
        cut, f"doc_id {kind.simpleString()}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
