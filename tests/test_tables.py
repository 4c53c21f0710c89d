"""Catalog tables and table maintenance helpers (rows made up by the tests)."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from liveplex.operators import nicknames as N
from liveplex.plans import jobs as J
from liveplex.plans import tables as TB


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_external_avro_table_appends_and_survives_drop(spark, tmp_path):
    name, folder = _name("avro_t"), str(tmp_path / "avro")
    TB.create_external_table(spark, name, "key STRING, chat STRING, ts TIMESTAMP", folder, "avro")
    rows = spark.createDataFrame([("k1", "hi", 1000)], "key string, chat string, ms long") \
        .select("key", "chat", F.timestamp_millis("ms").alias("ts"))
    TB.insert_into(rows, name)
    TB.insert_into(rows, name)
    assert spark.table(name).count() == 2
    assert name in {r.tableName for r in TB.list_tables(spark).collect()}
    TB.drop_table(spark, name)
    assert any(f.endswith(".avro") for f in os.listdir(folder))


def test_materialize_refuses_existing_table(spark, tmp_path):
    db = _name("db")
    TB.fresh_database(spark, db, str(tmp_path / "db"))
    df = spark.range(3)
    TB.materialize(df, f"{db}.t")
    with pytest.raises(Exception):
        TB.materialize(spark.range(5), f"{db}.t")
    assert spark.table(f"{db}.t").count() == 3


def test_insert_partitioned_replaces_only_present_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "part string, v int")
    TB.insert_partitioned(first, path, ["part"])
    TB.insert_partitioned(spark.createDataFrame([("a", 9)], "part string, v int"), path, ["part"])
    got = sorted((r.part, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9), ("b", 2)]


def test_index_shards_and_global_top_k(spark, tmp_path):
    index = spark.createDataFrame(
        [(f"id{i}", f"u{i % 7}", f"nick{i % 5}", 1000, 1, 2) for i in range(50)],
        "id string, userId string, userNick string, bStartTime long, "
        "nickChangeStartTime long, nickChangeEndTime long")
    J.write_index(index, str(tmp_path / "idx"), shards=3)
    files = [f for f in os.listdir(tmp_path / "idx") if f.endswith(".parquet")]
    assert len(files) == 3
    msgs = spark.createDataFrame([("u2", "k3"), ("u1", "k9"), ("u1", "k2"), ("u3", "k1")],
                                 "userId string, key string")
    assert [tuple(r) for r in N.first_by_user(msgs, 3).collect()] == [
        ("u1", "k2"), ("u1", "k9"), ("u2", "k3")]
