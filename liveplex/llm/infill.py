"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut between lines into prefix, middle and suffix. Marks are inserted
before the three parts in a byte buffer, then neighbouring parts change places:
each is reversed, then both together. The same rotation brings them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveplex.llm.tokens import batches

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, SPM, PSM = "plain", "spm", "psm"


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Let ``data[start:middle]`` and ``data[middle:end]`` change places."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def _marks(marks: tuple[str, str, str]) -> tuple[bytes, bytes, bytes]:
    """The marks as bytes; raises ValueError if text beside a mark could be taken for another."""
    found = tuple(m.encode() for m in marks)
    for i, a in enumerate(found):
        for j, b in enumerate(found):
            if not b or (i != j and b in a) or any(a.endswith(b[:k]) for k in range(1, len(b))):
                raise ValueError(f"marks that overlap: {marks}")
    return found


def rearrange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """``text``, cut at two bytes, as marked suffix, prefix, middle or prefix, suffix, middle."""
    prefix, suffix, middle = marks
    data = bytearray(text)
    data[second:second] = suffix
    data[first:first] = middle
    data[0:0] = prefix
    first, second = first + len(prefix), second + len(prefix) + len(middle)
    exchange(data, 0 if form == SPM else first, second, len(data))
    return bytes(data)


def restore(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    prefix, suffix, middle = marks
    data = bytearray(output)
    if form == SPM:
        exchange(data, 0, data.index(prefix), len(data))
    else:
        exchange(data, data.index(suffix), data.index(middle), len(data))
    for mark in (suffix, middle, prefix):
        at = data.index(mark)
        del data[at:at + len(mark)]
    return bytes(data)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   marks: tuple[str, str, str] = MARKS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its middle moved to the end.

    Columns: ``doc_id``, ``n_lines``, ``form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix first; ``plain``: unchanged), ``prefix_chars``, ``middle_chars`` and ``output``.
    Cuts and form follow from ``seed`` and the id alone, so reruns agree; documents
    without an id share one choice. ``percent`` of the documents are rearranged,
    ``spm_percent`` of these with the suffix first. A null text counts as empty.
    Empty texts and texts that hold a mark stay plain, with null lengths.
    """
    signs = _marks(marks)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    names = ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"]

    def row(name: object, data: bytes) -> tuple:
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
        if data and data[-1] != 10:
            ends = np.append(ends, len(data))
        digest = sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
        one, two, chosen, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
        if not data or chosen % 100 >= percent or any(sign in data for sign in signs):
            return name, len(ends), PLAIN, None, None, data
        cuts = sorted((one % (len(ends) + 1), two % (len(ends) + 1)))
        first, second = (int(ends[k - 1]) if k else 0 for k in cuts)
        form = SPM if order % 100 < spm_percent else PSM
        chars = [len(part.decode("utf-8", "replace")) for part in (data[:first], data[first:second])]
        return name, len(ends), form, *chars, rearrange(data, first, second, form, signs)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            types = [batch.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield from batches((row(name.as_py(), data.as_py() or b"") for name, data in zip(*batch.columns)),
                               pa.schema(list(zip(names, types))))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {kind}, n_lines long, form string, prefix_chars long, "
                                 "middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of each row of ``fill_in_middle``."""
    signs = _marks(marks)

    @F.pandas_udf("binary")
    def back(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f, signs) for o, f in zip(outputs, forms)], dtype=object)

    return back(F.col(output).cast("binary"), F.col(form)).cast("string")
