"""Token ids of whole texts, with a memory for words that were seen before.

Byte-pair encoding works on one word at a time and natural text repeats its
words, so each word is encoded once for each worker and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

# White space as the tokenizers' patterns define it.
_SPACE = r"\t-\r \x85\xa0  -     　"
# Units that no token reaches across: letters with one blank before them, up to white space, ASCII
# signs or digits; else anything up to white space; white space itself, without a last blank before a word.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_UNIT = re.compile(rf" ?[{_LETTERS}]++(?=[{_SPACE}!-@\[-`{{-~]|\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
MEMORY = 1_000_000
# So many characters are looked up together.
TOGETHER = 1 << 21


class Encoder:
    """Encodes texts with a tokenizer whose words never reach across white space.

    This holds for byte-level and end-of-word BPE with the usual split patterns.
    Special tokens that occur in a text are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers in native order; null counts as empty.

        Units that are new in about ``TOGETHER`` characters are encoded in one call.
        """
        held, size = [], 0
        for text in texts:
            held.append(_UNIT.findall(text or ""))
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _look_up(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > MEMORY:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        for unit, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[unit] = array("I", found.ids).tobytes()
        for units in texts:
            yield b"".join(map(self.known.__getitem__, units))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder for a tokenizer's JSON text, one for each worker process."""
    return Encoder(definition)


def definition(path: str) -> str:
    """Read a tokenizer file where the job is started; tasks get its text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` bytes of binary data from tuples."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 64 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if weight >= size:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
