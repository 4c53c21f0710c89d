"""Periodic runs of words: stretches that repeat one sequence of words at least twice.

Stretches of 1, 2, 4, ... words that occur more than once in a document get
numbers (a dictionary of basic factors), each level from the one below it. The
next occurrences of a stretch that lie at most half its length apart form
arithmetic progressions. Where progressions of the same stretch begin, or where
they end, less than twice its length apart, the distance is a possible period.
The dictionary then extends each proposal to both sides as far as the period holds.
Every run is found this way, so the search never compares all pairs of places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents are searched together until they have so many words.
TOGETHER = 1 << 18


def factors(words: np.ndarray) -> list[np.ndarray]:
    """For each length 1, 2, 4, ...: numbers of the stretches that start at each
    place and occur elsewhere, from 1; else 0. One more 0 follows at the end."""
    levels, at, key = [], np.arange(len(words)), words
    while len(at):
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        repeated = np.append(same, False) | np.append(False, same)
        number = np.cumsum(np.append(True, ~same))[repeated]
        if not len(number):
            break
        names = np.zeros(len(words) + 1, np.int64)
        names[at[order][repeated]] = np.unique(number, return_inverse=True)[1] + 1
        size = 1 << len(levels)
        levels.append(names)
        at = np.flatnonzero(names[:-size])
        at = at[names[at + size] > 0]
        key = names[at] * (len(words) + 1) + names[at + size]
    return levels


def _proposals(names: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places whose distance, from ``size`` to twice that, may be a period."""
    at = np.flatnonzero(names)
    at = at[np.argsort(names[at], kind="stable")]
    starts = np.append(True, (np.diff(names[at]) > 0) | (np.diff(at) > size // 2))
    group = np.cumsum(starts) - 1
    first, last = at[starts], at[np.append(starts[1:], True)]
    for places, groups, ends in ((at, group, first), (last, np.arange(len(last)), last)):
        while len(places):
            groups = groups + 1
            inside = groups < len(ends)
            places, groups = places[inside], groups[inside]
            other = ends[groups]
            # A last place may be near the next group's last, yet no further group is nearer.
            near = (names[places] == names[other]) & (other - places < 2 * size)
            places, groups, other = places[near], groups[near], other[near]
            far = other - places >= size
            yield places[far], other[far]


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from each ``a`` on (or before it) equal those at ``b``."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        names, size = levels[level], 1 << level
        if back:
            x, y = (np.maximum(p - length - size, -1) for p in (a, b))
        else:
            x, y = a + length, b + length
        length += size * ((names[x] == names[y]) & (names[x] > 0))
    return length


def find_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``least`` words, by start and period.

    Equal numbers in ``words`` are equal words. A run has its smallest period, at
    least twice, and no neighbouring word continues it.
    """
    levels = factors(words)
    pairs = [pair for level, names in enumerate(levels) for pair in _proposals(names, 1 << level)]
    if not pairs:
        return (np.zeros(0, np.int64),) * 3
    a, b = (np.concatenate(side) for side in zip(*pairs))
    start = a - _common(levels, a, b, back=True)
    length, period = b + _common(levels, a, b, back=False) - start, b - a
    long = length >= np.maximum(least, 2 * period)
    found = np.unique(np.stack([start, length, period])[:, long], axis=1)
    # A multiple of the smallest period gives the same stretch again.
    new = np.append(True, (np.diff(found[:2]) != 0).any(axis=0))[:found.shape[1]]
    start, length, period = found[:, new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _groups(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    held, size = [], 0
    for name, text in rows:
        held.append((name, (text or b"").split()))
        size += len(held[-1][1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame, least: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every periodic run of words in every document and keep each run's first period.

    Columns: ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in words from
    0, and ``period``, by start and period) and ``collapsed``, the words left, joined by
    single blanks. Words are what ASCII white space separates. A word is dropped if
    any run contains it beyond the run's first period. A null or empty text has no
    words; documents without an id and repeated rows are treated each on its own.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            pairs = ((name, text.as_py()) for name, text in zip(batch.column(0), batch.column(1)))
            for group in _groups(pairs):
                yield _searched(group, batch.schema.types[0])

    def _searched(group: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        sizes = np.array([len(words) for _, words in group])
        ends = np.cumsum(sizes)
        known: dict[bytes, int] = {}
        number = [known.setdefault(word, len(known)) for _, words in group for word in words]
        # Words of different documents differ, so no run reaches across.
        own = np.repeat(np.arange(len(group)), sizes) * max(len(known), 1) + np.array(number, np.int64)
        start, length, period = find_runs(own, least)
        change = np.zeros(len(own) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        keep = (np.cumsum(change) == 0).tolist()
        texts = [b" ".join(compress(words, keep[end - len(words):end]))
                 for (_, words), end in zip(group, ends.tolist())]
        owner = np.searchsorted(ends, start, side="right")
        offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(group))))
        runs = pa.StructArray.from_arrays([start - (ends - sizes)[owner], length, period], fields=list(run))
        return pa.RecordBatch.from_arrays(
            [pa.array([name.as_py() for name, _ in group], id_type), pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(texts, pa.binary())],
            names=["doc_id", "n_words", "runs", "collapsed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(search, f"doc_id {kind}, n_words long, "
                                    "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
