"""Made-up documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(n=120, seed=3):
    """Invented texts with copies, near copies, shared passages, nulls, blanks and a very long one."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeé漢ñ") for _ in range(rnd.randint(1, 8))) for _ in range(400)]
    prose = lambda k: " ".join(rnd.choice(words) for _ in range(k))
    passage, texts = prose(150), [prose(rnd.randint(1, 300)) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] = f"{prose(20)}\n{passage}\n{prose(rnd.randint(0, 20))}"
    texts[1:6] = [texts[0]] * 5
    for i in range(7, 12):
        changed = texts[6].split(" ")
        changed[rnd.randrange(len(changed))] = "x"
        texts[i] = " ".join(changed)
    texts += [None, "", " \t\n", "one", "one two", "a a a a a a", "Line x\nLine x\n\nLine x\n", prose(20000), "Ａ　b A\x1cB\x0bC"]
    rows = [(i, t, "en", rnd.choice(["a", "b", "é", None, "Z"]), None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[20], None, None, None)]


def frame(spark, rows=None, extra=True):
    """The documents with columns whose names operators also use."""
    df = spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
    if extra:
        for name in ["n_words", "size", "key", "kept", "fingerprint", "sign", "source_id", "ids", "m", "failed", "rank"]:
            df = df.selectExpr("*", f"'other' AS {name}")
    return df
