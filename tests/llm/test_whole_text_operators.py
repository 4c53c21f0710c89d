"""Periodic runs, infilling and token counts against plain versions and exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liveplex.llm import counts, infill, repetitions
from tests.llm.data import SCHEMA, documents, frame

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_runs(words, least):
    """Every run by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_all_runs_are_found():
    rnd = random.Random(4)
    for case in range(3000):
        size, letters = rnd.randint(0, 60), rnd.choice([1, 2, 3])
        words = [rnd.randrange(letters) for _ in range(size)]
        if case % 3 == 0 and size:
            words = (words[:rnd.randint(1, 12)] * size)[:size]
            words[rnd.randrange(size)] = 7
        least = rnd.choice([2, 12])
        got = repetitions.find_runs(np.array(words, np.int64), least)
        assert list(zip(*(column.tolist() for column in got))) == plain_runs(words, least)


def test_fibonacci_word_has_all_its_runs():
    # Of all words, these have nearly the most runs, nested in each other.
    a, b = [0], [0, 1]
    while len(b) < 200:
        a, b = b, b + a
    got = repetitions.find_runs(np.array(b), 2)
    assert list(zip(*(column.tolist() for column in got))) == plain_runs(b, 2)


def test_runs_of_documents(spark):
    rows = documents(60) + [(900 + i, t, None, None, 0) for i, t in enumerate(
        ["x " * 30000, "go left, " * 9 + "stop", " a b\nc a\tb c a b c a b c\x0b", "a b c d e f " * 2])]
    got = repetitions.collapse_runs(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = {}
    for name, text, *_ in rows:
        texts.setdefault(name, text)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        if len(words) > 1000:
            continue
        runs = plain_runs(words, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {row.doc_id: row for row in got}
    assert by_id[900].collapsed == "x" and by_id[901].collapsed == "go left, stop"
    assert by_id[902].collapsed == "a b c" and by_id[903].collapsed == "a b c d e f"


def test_marked_middles_and_way_back(spark):
    rows = documents(60) + [(900, "one\ntwo <M> three\n", None, None, 0), (901, "é\r\n\n漢<\n>P>", None, None, 0)]
    found = infill.fill_in_middle(frame(spark, rows), percent=80).withColumn("back", infill.restored())
    got = found.collect()
    assert sorted(r.back for r in got) == sorted(t or "" for _, t, *_ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        if r.form == "plain":
            assert r.output == r.back and r.prefix_chars is None and r.middle_chars is None
            continue
        first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = r.back[:first], r.back[first:second], r.back[second:]
        assert all(part == "" or part.endswith("\n") for part in (prefix, r.back[:second]) if part != r.back)
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    again = infill.fill_in_middle(frame(spark, rows).repartition(5), percent=80)
    assert found.drop("back").exceptAll(again).isEmpty()


def test_own_marks_must_not_overlap(spark):
    own = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    docs = frame(spark, documents(20))
    got = infill.fill_in_middle(docs, marks=own).withColumn("back", infill.restored(marks=own))
    assert sorted(r.back for r in got.collect()) == sorted(t or "" for _, t, *_ in documents(20))
    for marks in [("ab", "bc", "x"), ("a", "a", "b"), ("", "a", "b"), ("aba", "x", "y")]:
        with pytest.raises(ValueError):
            infill.fill_in_middle(docs, marks=marks)


def test_token_counts_equal_the_tokenizers(spark):
    rows = documents(60) + [(900, "<|endoftext|> a<|endoftext|>", None, None, 0), (901, "x" * 200_000, None, None, 0)]
    tokenizer = Tokenizer.from_file(BYTES)
    want = sorted((len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for t in (r[1] or "" for r in rows))
    got = counts.count_tokens(frame(spark, rows), BYTES)
    assert sorted((r.n_bytes, r.n_tokens) for r in got.collect()) == want


def test_long_texts_are_split_where_no_token_crosses():
    rnd, tokenizer = random.Random(2), Tokenizer.from_file(BYTES)
    for _ in range(1500):
        text = "".join(rnd.choice(["a", "é", "'s", " ", "  ", "\n", "\t", "\xa0", "\x1c", "　", "12", ".", "<|endoftext|>"])
                       for _ in range(40))
        parts = list(counts.pieces(text, 3))
        assert "".join(parts) == text
        encoded = [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids]
        assert encoded == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repetitions.collapse_runs(none).isEmpty() and counts.count_tokens(none, BYTES).isEmpty()
    assert infill.fill_in_middle(none).withColumn("back", infill.restored()).isEmpty()


def test_text_ids_are_kept(spark):
    docs = frame(spark, [(1, "a\nb", None, None, 0), (None, None, None, None, 0)]).withColumn("doc_id", F.col("doc_id").cast("string"))
    for found in (repetitions.collapse_runs(docs), infill.fill_in_middle(docs), counts.count_tokens(docs, BYTES)):
        assert {r.doc_id for r in found.collect()} == {"1", None}
