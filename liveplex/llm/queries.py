"""Each corpus operator applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveplex.llm import (
    archives, counts, infill, licenses, mixing, packing, passages, quality, records, secrets, simhash, topk,
)
from liveplex.session import work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    found = packing.pack(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=0)
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, counted by kind and listed with their places."""
    found = secrets.scan_secrets(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == secrets.KINDS.index(kind))).cast("long")
    fixed = F.filter("secrets", lambda s: s["rank"] != secrets.KINDS.index("entropy"))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secrets.KINDS),
                        F.sha2(secrets.spans_text(fixed), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the archives that it was written to."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    packages = archives.write_packages(pages, work_dir(spark, "archives"))
    return archives.payload_sizes(archives.read_packages(packages)).select(
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_notices(_documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with cyclic source weights takes."""
    found = mixing.mix(_documents(spark, folder))
    return found.withColumn("taken", F.col("size") * F.col("copies"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it and its host pass."""
    return quality.judge(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when all passages of 400 repeated bytes are removed."""
    found = passages.remove_repeats(_documents(spark, folder), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in binary token files, read back from them."""
    files = records.write_records(_documents(spark, folder), work_dir(spark, "tokens"),
                                  _tokenizer("byte_bpe_50k.json"), end_id=2)
    return records.read_records(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the result and of the way back."""
    found = infill.fill_in_middle(_documents(spark, folder), seed=7, percent=100, spm_percent=50)
    return found.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    found = counts.count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)
