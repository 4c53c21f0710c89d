"""Exact top-k search over vectors by aggregating sorted lists without random access.

Dimensions are dealt to a few groups. Each group gives a query one list of
partial scores, best first. The lists are read in step; what has been read
bounds each vector's score from below and above. Reading stops as soon as no
vector outside the candidates can reach the k-th best score, and only the
candidates' scores are resolved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveplex.llm.common import materialize

SCALE = 64
GROUPS = 4
# A task holds so many queries and so many candidates at a time.
QUERIES, CANDIDATES = 512, 32768
# Vectors with larger quantized components are scored apart, as their scores may not fit 64 bits.
LARGEST = float(1 << 27)


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if any is null, not finite or beyond ``LARGEST``."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fine = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return F.when(fine, F.transform(F.when(fine, scaled), lambda x: F.floor(x).cast("int")))


def large_components(vector: Column, scale: int = SCALE) -> Column:
    """scale * x of each component, not rounded; null if any is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    most = F.lit(sys.float_info.max)
    return F.when(F.forall(values, lambda x: F.abs(x) <= most),
                  F.transform(values, lambda x: F.greatest(F.least(x * scale, most), -most)))


def best(parts: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and scores of the ``k`` best columns of ``parts`` (a row per list), ties to smaller ids.

    Columns whose id is ``own`` take no part.
    """
    groups, n = parts.shape
    lowest = parts.min(axis=1)
    low, seen = np.full(n, lowest.sum()), np.zeros(n, np.int64)
    low[ids == own] = np.iinfo(np.int64).min // 2
    depth, done = min(n, max(4 * k, n // 32)), 0
    while True:
        # The next stretch of each list; the order within it doesn't matter.
        frontier = np.empty(groups, np.int64)
        for g, row in enumerate(parts):
            frontier[g] = np.partition(row, n - depth)[n - depth]
            new = np.flatnonzero((row >= frontier[g]) & (seen >> g & 1 == 0))
            low[new] += row[new] - lowest[g]
            seen[new] |= 1 << g
        unread = frontier - lowest
        slack = np.array([sum(unread[g] for g in range(groups) if not s >> g & 1) for s in range(1 << groups)])
        goal = np.partition(low, n - k)[n - k] if k < n else np.iinfo(np.int64).min
        open_ = np.flatnonzero(low + slack[seen] >= goal)
        if depth == n or len(open_) <= 8 * k and frontier.sum() < goal:
            open_ = open_[ids[open_] != own]
            scores = parts[:, open_].sum(axis=0)
            order = np.lexsort((ids[open_], -scores))[:k]
            return open_[order], scores[order]
        depth = min(n, 4 * depth)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, groups: int = GROUPS) -> Iterator[tuple[int, int, int]]:
    """``(query, vector, score)`` of the ``k`` best vectors of a block for each query."""
    exact = np.abs(vectors).max(initial=0) * float(np.abs(queries).max(initial=0)) * vectors.shape[1] < 1 << 53
    kind = np.float64 if exact else np.int64
    cuts = [slice(g, None, groups) for g in range(min(groups, max(1, vectors.shape[1])))]
    lists = [np.ascontiguousarray(vectors[:, c].T, kind) for c in cuts]
    for at in range(0, len(queries), 16):
        some = queries[at:at + 16].astype(kind)
        parts = np.stack([some[:, c] @ x for c, x in zip(cuts, lists)], axis=1).astype(np.int64)
        for name, part in zip(query_ids[at:at + 16].tolist(), parts):
            found, scores = best(part, k, ids, name)
            yield from ((name, i, s) for i, s in zip(ids[found].tolist(), scores.tolist()))


def search_large(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """Like ``search_block`` for whole numbers of any size, held as doubles.

    A score beyond 64 bits counts as the nearest 64-bit number. Floating point
    bounds each score; scores that may be among the best are then computed exactly.
    """
    numbers = lambda row: [int(x) for x in row.tolist()]
    end = 2.0 ** 63
    for name, query in zip(query_ids.tolist(), queries):
        with np.errstate(all="ignore"):
            score = vectors @ query
            error = np.abs(vectors) @ np.abs(query) * ((len(query) + 2) * 2.0 ** -52) + 1
            known = np.isfinite(score) & np.isfinite(error)
            low = np.where(known, score - error, -end).clip(-end, end)
            high = np.where(known, score + error, end).clip(-end, end)
        others = np.flatnonzero(ids != name)
        if len(others) > k:
            others = others[high[others] >= np.partition(low[others], len(others) - k)[len(others) - k]]
        asked, found = numbers(query), []
        for i in others.tolist():
            # Equal bounds mean that the score lies beyond 64 bits.
            exact = int(low[i]) if low[i] == high[i] else sum(a * b for a, b in zip(asked, numbers(vectors[i])))
            found.append((-max(min(exact, (1 << 63) - 1), -1 << 63), int(ids[i])))
        yield from ((name, i, -s) for s, i in sorted(found)[:k])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a score."""
    column = column.combine_chunks()
    sizes, values = column.value_lengths().fill_null(0).to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(column), width), np.float64 if values.dtype.kind == "f" else np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
    """The best matches of ordinary vectors among themselves, then of pairs with a large vector."""
    if not len(queries) or not len(candidates):
        return
    width = max(pc.max(t.column(c).combine_chunks().value_lengths()).as_py() or 0
                for t in (queries, candidates) for c in ("v", "large"))
    ids = lambda t: t.column("id").to_numpy()
    ordinary = lambda t: _matrix(t.column("v"), width)
    # A row has one of the two vectors; the other one is zero.
    doubles = lambda t: ordinary(t) + np.floor(_matrix(t.column("large"), width))
    (asked, large_asked), (held, large_held) = (
        (t.filter(pc.is_valid(t.column("v"))), t.filter(pc.is_null(t.column("v")))) for t in (queries, candidates))
    if len(asked) and len(held):
        yield from search_block(ids(held), ordinary(held), ids(asked), ordinary(asked), k)
    if len(large_asked):
        yield from search_large(ids(candidates), doubles(candidates), ids(large_asked), doubles(large_asked), k)
    if len(asked) and len(large_held):
        yield from search_large(ids(large_held), doubles(large_held), ids(asked), doubles(asked), k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
          embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Queries are the rows where ``is_query`` holds; all other rows are candidates,
    and so are the other queries. Scores are inner products of quantized vectors;
    one beyond 64 bits counts as the nearest 64-bit number. Vectors with a null id,
    and null vectors or those with a null or non-finite component, take no part.
    Of repeated ids one row counts.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), quantized(F.col(embedding), scale).alias("v"),
                          large_components(F.col(embedding), scale).alias("large"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    # A row carries only one of its two forms.
    rows = rows.withColumn("large", F.when(F.col("v").isNull(), F.col("large")))
    rows = materialize(rows.where("id IS NOT NULL AND (v IS NOT NULL OR large IS NOT NULL)").groupBy("id").agg(
        F.max(F.struct("v", "large")).alias("form"), F.max("asks").alias("asks"))
        .select("id", "form.v", F.when(F.col("form.v").isNull(), F.col("form.large")).alias("large"), "asks"))
    size = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    blocks, asking = (max(1, -(-n // most)) for n, most in zip(size, (CANDIDATES, QUERIES)))
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("id", "v", "large", block(asking, 1).alias("q"), every(blocks).alias("c"))
    held = rows.select("id", "v", "large", every(asking).alias("q"), block(blocks, 2).alias("c"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = list(zip(*_search(queries, candidates, k))) or [()] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    near = asked.groupBy("q", "c").cogroup(held.groupBy("q", "c")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
