"""Packing tokenized documents into training sequences of fixed length.

Each task packs what it reads, in one pass and with bounded memory: a fixed
number of sequences is open, and a bitset holds which amounts of free space
occur among them, so the tightest fit is found with two bit operations. When
nothing fits and no more may be opened, the fullest sequence is closed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveplex.llm.tokens import batches, definition, encoder

LENGTH = 2048
OPEN = 1024
WIDTH = 4


class Bins:
    """Open bins by free space. An item is a tuple whose first field is its length."""

    def __init__(self, size: int, limit: int | None = None):
        self.size, self.limit, self.count = size, limit, 0
        self.free, self.bins = 0, defaultdict(list)

    def _take(self, room: int) -> list[tuple]:
        taken = self.bins[room].pop()
        if not self.bins[room]:
            self.free ^= 1 << room
        self.count -= 1
        return taken

    def add(self, item: tuple) -> Iterator[list[tuple]]:
        """Place an item; yields the bins that this closes."""
        fits = self.free >> item[0]
        if fits:
            room = item[0] + (fits & -fits).bit_length() - 1
            target = self._take(room)
        else:
            if self.count == self.limit:
                yield self._take((self.free & -self.free).bit_length() - 1)
            room, target = self.size, []
        target.append(item)
        room -= item[0]
        if not room:
            yield target
            return
        self.bins[room].append(target)
        self.free |= 1 << room
        self.count += 1

    def rest(self) -> list[list[tuple]]:
        """The bins still open, packed again from the longest item down if that saves any."""
        left = [b for same in self.bins.values() for b in same]
        again, closed = Bins(self.size), []
        for item in sorted((x for b in left for x in b), key=lambda x: -x[0]):
            closed += again.add(item)
        closed += [b for same in again.bins.values() for b in same]
        return min(left, closed, key=len)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH, open_bins: int = OPEN,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of at most ``length`` tokens, as one row per piece of a document.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset`` (place in the sequence). Each document ends with ``end_id``.
    Only longer documents are cut. A null or empty text is just ``end_id``;
    repeated rows are packed each. ``tokenizer`` is the path of its JSON file.
    """
    model, end = definition(tokenizer), end_id.to_bytes(WIDTH, "little")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model).encode
        number = TaskContext.get().partitionId() << 33
        types, bins = [], Bins(length, open_bins)

        def closed() -> Iterator[list[tuple]]:
            for batch in source:
                types[:] = [batch.schema.types[0]]
                for name, ids in zip(batch.column(0), encode(content.as_py() for content in batch.column(1))):
                    ids, name = ids + end, name.as_py()
                    for piece, at in enumerate(range(0, len(ids), length * WIDTH)):
                        part = ids[at:at + length * WIDTH]
                        yield from bins.add((len(part) // WIDTH, name, piece, at // WIDTH, part))
            yield from bins.rest()

        def placed() -> Iterator[tuple]:
            for sequence, items in enumerate(closed(), number):
                offset = 0
                for size, name, piece, start, part in items:
                    yield name, piece, start, size, part, sequence, offset
                    offset += size

        first = next(rows := placed(), None)
        if first:
            kinds = [*types, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield from batches(_chain(first, rows), pa.schema(list(zip(names, kinds))))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary, "
                                "sequence_id long, offset long")


def _chain(first: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rows
