"""Quality rules for documents and for the hosts that they come from.

Every document is measured by itself. Then the share of failing documents of
each host is estimated, pulled towards the typical host by a beta prior that is
fitted to all hosts, so that a host with three documents isn't judged by three
coin tosses. Documents of hosts that are almost entirely junk are rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveplex.llm.common import WORD, if_small, let, materialize, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.9
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs again in ``words``.

    Each window becomes one long: the high bits of its hash over its position.
    After sorting, equal windows are neighbours; their words are compared, too.
    """
    n = F.size(words)
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n.cast("long")))) - 1

    def packed(mask: Column) -> Column:
        key = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3)))
        return F.array_sort(F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: key(i).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

    def repeated(keys: Column, mask: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            at = lambda x, k: F.get(words, x.bitwiseAND(mask).cast("int") + k)
            return F.coalesce((a.bitwiseXOR(b) <= mask) & (a.bitwiseXOR(b) >= 0)
                              & (at(a, 0) == at(b, 0)) & (at(a, 1) == at(b, 1))
                              & (at(a, 2) == at(b, 2)), F.lit(False))
        hits = F.filter(keys, lambda x, p: same(x, F.get(keys, p + 1)) | same(x, F.get(keys, p - 1)))
        return F.array_sort(F.transform(hits, lambda x: x.bitwiseAND(mask)))

    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    covered = lambda at: F.aggregate(
        at, start, lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"),
                                           i.alias("last")), lambda acc: acc["n"])
    found = let(low, lambda mask: let(packed(mask), lambda keys: covered(repeated(keys, mask))))
    return F.when(n < 4, F.lit(0).cast("long")).otherwise(found)


def measures(text: Column) -> Column:
    """The measures of one text as a struct of longs; a null text counts as empty."""
    def lines(t: Column) -> Column:
        return let(F.filter(F.split(t, "\n", -1), lambda x: x.rlike(WORD)),
                   lambda x: F.size(x) - F.size(F.array_distinct(x)))

    def of(t: Column) -> Column:
        return let(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            lines(t).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words")))

    return let(F.coalesce(text, F.lit("")), of)


def fails(m: Column) -> Column:
    """Whether a text with the measures ``m`` fails the document rules."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rejected_hosts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Hosts whose estimated share of failing documents exceeds ``max_rate``.

    ``judged`` has the columns ``host`` and ``failed``. The prior has the mean
    failure rate of all documents; its strength comes from how much hosts differ
    beyond what chance explains. Rows without a host count for no host.
    """
    hosts = materialize(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")))
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                      F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares")).first()
    if not total["n"]:
        return hosts.select("host")
    mean = total["bad"] / total["n"]
    noise = mean * (1 - mean)
    spread = total["squares"] / total["n"] - mean ** 2 - noise * (total["hosts"] - 1) / total["n"]
    strength = min(max(noise / spread - 1, 1.0), 1000.0) if spread > 1e-9 else 1000.0
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.where(rate > max_rate).select("host")


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document: id, measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. Repeated rows are judged one by
    one. A document without a host is judged by itself alone. Other columns of
    ``docs`` aren't read, whatever their names.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"),
                           measures(F.col(text)).alias("m"))
    judged = materialize(measured.withColumn("failed", fails(F.col("m"))))
    bad = if_small(materialize(rejected_hosts(judged, max_rate).withColumn("host_rejected", F.lit(True))))
    return judged.join(bad, "host", "left").select(
        "doc_id", *(F.col("m")[x].alias(x) for x in MEASURES), F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("host_rejected").isNull()).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source",
              max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs`` that pass the document rules and whose host isn't rejected.

    The rows are stored with their verdict first: measuring a text costs far more
    than reading it again.
    """
    flag = "_failed"
    while flag in docs.columns:
        flag = "_" + flag
    judged = stored(docs.withColumn(flag, let(measures(F.col(text)), fails)), "quality")
    hosts = judged.select(F.col(host).cast("string").alias("host"), F.col(flag).alias("failed"))
    bad = if_small(materialize(rejected_hosts(hosts, max_rate)))
    return judged.where(~F.col(flag)).join(
        bad, judged[host].cast("string") == bad["host"], "left_anti").drop(flag)
