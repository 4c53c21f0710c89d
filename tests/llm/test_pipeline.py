"""The corpus pipeline from a small documents table to training sequences."""

import os
import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.data import SCHEMA


def invented(n, seed):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 8))) for _ in range(n))


def test_stages_take_effect_in_order(spark, tmp_path):
    texts = {i: invented(150, i) for i in range(40)}
    texts |= {i: texts[0] for i in range(40, 60)}
    texts |= {60: "too short", 61: None, 62: "again and again " * 60, 63: invented(6000, 63)}
    # The credential is made up for the test.
    texts[64] = f"{invented(80, 64)} password = hunter22secret {invented(80, 65)}"
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    names = {r["doc_id"] for r in found}
    assert not names & {60, 61, 62} and len(names & {0, *range(40, 60)}) <= 1
    assert names <= set(texts) and len(names) > 20
    used = defaultdict(list)
    for r in found:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in used.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert not any("hunter22" in tokenizer.decode(list(r["ids"])) for r in found)
    assert max(Counter((r["doc_id"], r["piece"]) for r in found).values()) <= 3


def test_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_all_stages_but_the_last_return_documents(spark):
    docs = spark.createDataFrame([(1, invented(90, 1), "en", "a", 1)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
