"""Token counts of whole texts, without keeping the tokens.

Arrow functions encode texts in batches of about equal bytes and return only
their lengths. A long text is split where no token can reach across, so that one
batch never grows with the longest document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liveplex.llm.tokens import definition

# Bytes that are encoded in one call, and characters after which a text may be split.
BATCH = 1 << 20
PIECE = 1 << 16
# Before white space that follows something else, every word ends.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters (but the last), split at safe places."""
    start = 0
    while cut := _SAFE.search(text, start + size):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer`` is the path of a JSON file whose tokens never reach across the start
    of white space, as with byte-level BPE and its usual pattern. Special tokens
    are recognized inside texts, but none are added. A null or empty text counts 0;
    repeated rows and rows without an id are counted each. A text without any white
    space is encoded whole.
    """
    model = definition(tokenizer)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"),
                       whole.alias("text"))

    def lengths(texts: Iterator[str]) -> Iterator[tuple[int, int]]:
        """Each piece's text number and number of tokens."""
        encode, held, owners, size = _tokenizer(model).encode_batch_fast, [], [], 0
        for number, content in enumerate(texts):
            for piece in pieces(content):
                held.append(piece)
                owners.append(number)
                size += len(piece.encode())
                if size >= BATCH:
                    yield from zip(owners, map(len, encode(held, add_special_tokens=False)))
                    held, owners, size = [], [], 0
        yield from zip(owners, map(len, encode(held, add_special_tokens=False)))

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            counts = np.zeros(batch.num_rows, np.int64)
            for number, length in lengths(content.as_py() for content in batch.column(2)):
                counts[number] += length
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
