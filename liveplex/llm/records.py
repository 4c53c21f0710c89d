"""Token ids in length-delimited binary files, with an index for shuffled reads.

A record is framed like this, all numbers little-endian::

    length of the content     8 bytes
    masked CRC-32 of these    4 bytes
    content                   a flag byte (1: the document has an id), the id in
                              8 bytes, then the token ids, 2 or 4 bytes each
    masked CRC-32 of it       4 bytes

The mask keeps a checksum from being the checksum of data that holds checksums.
The index beside each file has 16 bytes a record: where the record starts and
how many token ids the file has before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveplex.llm.common import materialize
from liveplex.llm.files import Ahead, create, open_ranges
from liveplex.llm.tokens import batches, definition, encoder

INDEX, DOC = "<QQ", "<?q"


def masked(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(content: bytes) -> bytes:
    """One record: ``content`` between its length and its checksums."""
    size = len(content).to_bytes(8, "little")
    return b"".join((size, masked(size).to_bytes(4, "little"), content, masked(content).to_bytes(4, "little")))


def unframe(source: Ahead, at: int) -> bytes:
    """The content of the record at ``at``; raises ValueError if it is damaged."""
    head = source.read(at, 12)
    size, check = struct.unpack("<QI", head)
    if masked(head[:8]) != check:
        raise ValueError(f"damaged record length at byte {at}")
    data = source.read(at + 12, size + 4)
    if masked(data[:-4]) != int.from_bytes(data[-4:], "little"):
        raise ValueError(f"damaged record at byte {at}")
    return data[:-4]


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents in ascending order of their integer ids; returns the files.

    The files' rows have ``shard`` (their order), ``path``, ``width`` (bytes an id),
    ``n_docs`` and ``n_tokens``. Each document ends with ``end_id``. A null text is
    empty; documents without an id come last; repeated rows are written each. A
    task that is run again writes new files, and only those of the run that
    counted are listed.
    """
    spark, model = docs.sparkSession, definition(tokenizer)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*(F.lit(i / shards) for i in range(1, shards))) if shards > 1 else F.array(F.lit(0.5))
    bounds = np.array(rows.agg(F.percentile_approx("doc_id", steps, 100 * shards)).first()[0] or [], np.int64)

    def tokenize(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        dtype = "<u2" if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype).tobytes()

        def encoded() -> Iterator[tuple]:
            for batch in source:
                texts = (content.as_py() for content in batch.column(1))
                for name, ids in zip(batch.column(0).to_pylist(), own.encode(texts)):
                    shard = len(bounds) if name is None else int(np.searchsorted(bounds, name))
                    ids = np.frombuffer(ids, "<u4").astype(dtype).tobytes() + end
                    yield min(shard, shards - 1), name, ids, int(dtype[-1])

        yield from batches(encoded(), pa.schema(
            {"shard": pa.int32(), "doc_id": pa.int64(), "ids": pa.binary(), "width": pa.int32()}.items()))

    def write(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = index = None
        at = tokens = count = 0
        for batch in source:
            if data is None:
                shard, width = batch.column("shard")[0].as_py(), batch.column("width")[0].as_py()
                path = f"{folder}/tokens-{shard:06d}-{uuid4().hex[:8]}.rec"
                data, index = create(path), create(f"{path}.idx")
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = ids.as_py()
                record = frame(struct.pack(DOC, name is not None, name or 0) + ids)
                index.write(struct.pack(INDEX, at, tokens))
                data.write(record)
                at, tokens, count = at + len(record), tokens + len(ids) // width, count + 1
        if data is not None:
            data.close()
            index.close()
            yield from batches(iter([(shard, path, width, count, tokens)]), pa.schema(
                {"shard": pa.int32(), "path": pa.string(), "width": pa.int32(), "n_docs": pa.int64(), "n_tokens": pa.int64()}.items()))

    sorted_rows = (rows.mapInArrow(tokenize, "shard int, doc_id long, ids binary, width int")
                   .repartitionById(shards, F.col("shard"))
                   .sortWithinPartitions("shard", F.col("doc_id").asc_nulls_last(), "ids"))
    return materialize(sorted_rows.mapInArrow(write, "shard int, path string, width int, n_docs long, n_tokens long"))


def read_file(path: str, width: int, order: np.ndarray | None = None) -> Iterator[tuple]:
    """``(doc_id, ids before it in the file, ids)`` of each record, or of those that
    ``order`` numbers, in that order."""
    with open_ranges(f"{path}.idx") as file:
        index = np.frombuffer(file.read(), "<u8").reshape(-1, 2)
    with open_ranges(path) as file:
        source = Ahead(file)
        for at, before in index if order is None else index[order]:
            content = unframe(source, int(at))
            known, name = struct.unpack_from(DOC, content)
            ids = np.frombuffer(content, f"<u{width}", offset=struct.calcsize(DOC)).astype("<u4")
            yield name if known else None, int(before), ids


def read_records(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) of every record in the files of ``write_records``."""
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    count = (files.agg(F.max("shard")).first()[0] or 0) + 1
    tasks = files.select("shard", "path", "width", before.alias("before")).repartitionById(count, F.col("shard"))

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((name, row["before"] + at, len(ids), ids.tobytes()) for batch in source for row in batch.to_pylist()
                for name, at, ids in read_file(row["path"], row["width"]))
        yield from batches(rows, pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}.items()))

    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
