"""Known byte and hash vectors of the cell layout."""

import pytest

from liveplex.functions.keys import java_string_hash, key_time, salt_bucket


def test_java_string_hash(spark):
    df = spark.createDataFrame([("bj1^1582635623000", 1007335454), ("bj2^1582635623000", 367403615),
                                ("토마토^1", 1636141067), ("a😀^5", 1793340443),
                                ("polygenelubricants", 0)], ["s", "masked"])
    got = df.select("masked", (java_string_hash("s") % 2147483648).alias("h")).collect()
    assert all(r.masked == r.h for r in got)


def test_salt_bucket(spark):
    df = spark.createDataFrame([("bj1", "1582635623000"), ("bj2", "1582635623000")], ["b", "f"])
    assert [r[0] for r in df.select(salt_bucket("b", "f", 5)).collect()] == [4, 0]
    assert [r[0] for r in df.select(salt_bucket("b", "f", 1)).collect()] == [0, 0]


def test_key_time_zones(spark):
    df = spark.createDataFrame([(1582635623123,)], ["ms"])
    row = df.select(key_time("ms"), key_time("ms", "Asia/Seoul")).first()
    assert tuple(row) == ("20200225-130023.123", "20200225-220023.123")


def test_key_time_repeated_dst_hour(spark):
    # Two instants an hour apart that share the local wall time 01:30 on the
    # New York fall-back night keep their true (different) UTC key times.
    df = spark.createDataFrame([(1667712600000,), (1667716200000,)], ["ms"])
    utc = [r[0] for r in df.select(key_time("ms")).collect()]
    local = [r[0] for r in df.select(key_time("ms", "America/New_York")).collect()]
    assert utc == ["20221106-053000.000", "20221106-063000.000"]
    assert local == ["20221106-013000.000", "20221106-013000.000"]


def _jdk_hash(text):
    data = text.encode("utf-16-be", "surrogatepass")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h


def test_java_string_hash_matches_jdk_rule(spark):
    import random
    rng = random.Random(7)
    alphabet = ["a", "Z", "0", "^", " ", "\x00", "é", "토", "마", "😀", "🍀", "𝄞", "　"]
    texts = ["", "x", "\x00", "😀😀"] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40)))
                                      for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(java_string_hash("s")).collect()]
    assert got == [_jdk_hash(t) for t in texts]
