"""Finding and masking credentials in texts, with built-in functions only.

Three kinds have a fixed form: an assignment to a name such as ``password``, an
access key id, and a long hexadecimal string. Other secrets are found by their
randomness: the Shannon entropy of a window that slides over each long token is
kept up to date from character counts, and its peak is held against a threshold
for the token's character class. Tokens that are known to be harmless are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveplex.llm.common import let

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

# Tokens to slide over. A letter-only token is a word and not a candidate.
WINDOW = 20
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
HEXADECIMAL, HEX_BITS = "^[0-9A-Fa-f]+$", 3.0
# Other character classes, the first that fits counts, with the bits a character that 99 of 100
# random windows exceed: digits with letters of one case (capitals as in base32), both cases.
# Words of one case that are joined by signs vary as much as random letters, so they need more.
CLASSES = [("[0-9A-Z]{20}", 3.3), ("[0-9a-z]{20}", 3.4), ("^(?=[^a-z]*[a-z])[^A-Z]*[A-Z]", 3.6), ("", 3.9)]
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Harmless: no digit or no letter, UUIDs, path- or slug-like words, example keys. The repeated group
# never gives back what it took, so a very long path needs no deep stack.
ALLOWED = (r"^[^0-9]*$|^[^A-Za-z]*$|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
           r"|^/?(?:[A-Za-z]+|[0-9]+)(?:[-/_=](?:[A-Za-z]+|[0-9]+))++/?$|(?i:example|sample|placeholder)")

KINDS = ["assign", "access", "hex", "entropy"]
SPAN = "array<struct<start:int,rank:int,end:int>>"
MASK = "[SECRET]"


def _matches(text: Column, pattern: str, rank: int, keep) -> Column:
    """Spans of a pattern's matches, leftmost first, from the texts between them.

    ``keep(i, match)`` tells whether the i-th match counts.
    """
    def placed(found: Column) -> Column:
        def step(gaps: Column):
            def add(acc: Column, i: Column) -> Column:
                start = acc["at"] + F.length(F.get(gaps, i))
                end = start + F.length(F.get(found, i))
                span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
                return F.struct(end.alias("at"), F.when(keep(i, F.get(found, i)), F.concat(acc["spans"], span))
                                .otherwise(acc["spans"]).alias("spans"))
            return add
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1), zero, step(gaps), lambda acc: acc["spans"]))
        ).otherwise(F.array().cast(SPAN))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _peak_entropy(token: Column, alphabet: str) -> Column:
    """The highest entropy of any window of ``token``, in bits a character.

    With counts c the entropy is log2(w) - sum(c * log2(c)) / w. A step changes
    two counts, so the sum is corrected by four terms and never built anew.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))

    def changed(state: Column, char: Column, by: int) -> Column:
        def at(p: Column) -> Column:
            count = F.element_at(state["counts"], p)
            counts = F.concat(F.slice(state["counts"], 1, p - 1), F.array(count + by),
                              F.slice(state["counts"], p + 1, len(alphabet)))
            return F.struct(counts.alias("counts"),
                            (state["sum"] + term(count + by) - term(count)).alias("sum"),
                            state["least"].alias("least"))
        return let(F.instr(F.lit(alphabet), char), at)

    def slide(chars: Column):
        def step(state: Column, i: Column) -> Column:
            added = changed(state, F.get(chars, i), 1)
            moved = let(added, lambda s: F.when(i >= WINDOW, changed(s, F.get(chars, i - WINDOW), -1)).otherwise(s))
            return let(moved, lambda s: F.struct(
                s["counts"].alias("counts"), s["sum"].alias("sum"),
                F.when(i >= WINDOW - 1, F.least(s["least"], s["sum"])).otherwise(s["least"]).alias("least")))
        return step

    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(float("inf")).alias("least"))
    return let(F.split(token, ""), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.length(token) - 1), zero, slide(chars),
        lambda s: F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW))


def _random(token: Column) -> Column:
    bits = F.coalesce(*(F.when(token.rlike(kind), F.lit(least)) for kind, least in CLASSES))
    return ~token.rlike(ALLOWED) & F.when(
        token.rlike(HEXADECIMAL), _peak_entropy(F.lower(token), ALPHABET[:16]) > HEX_BITS
    ).otherwise(_peak_entropy(token, ALPHABET) > bits)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as structs of start, rank of the kind and end.

    Positions count code points, ends are exclusive. Spans are sorted by start,
    then kind. A random token that spans of a fixed form cover fully isn't
    reported again. A null text has no secrets.
    """
    every = lambda i, m: F.lit(True)

    def fixed(t: Column) -> Column:
        assigned = lambda i, m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= MIN_ASSIGNED
        return F.concat(_matches(t, ASSIGN, 0, assigned), _matches(t, ACCESS, 1, every), _matches(t, HEX, 2, every))

    def both(t: Column, base: Column) -> Column:
        tokens = _matches(t, TOKEN, 3, lambda i, m: _random(m))
        reached = lambda x: F.aggregate(base, x["start"], lambda at, b: F.when(
            b["start"] <= at, F.greatest(at, b["end"])).otherwise(at))
        return F.array_sort(F.concat(base, F.filter(tokens, lambda x: reached(x) < x["end"])))

    return let(F.coalesce(text, F.lit("")), lambda t: let(F.array_sort(fixed(t)), lambda base: both(t, base)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` (see ``secret_spans``) for every row of ``docs``.

    Repeated rows are scanned one by one; other columns aren't read.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text)).alias("secrets"))


def masked(text: Column) -> Column:
    """The text with each stretch of secrets replaced by ``MASK``."""
    def join(acc: Column, s: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        apart = F.struct(s["start"].alias("start"), s["end"].alias("end"))
        return F.when((F.size(acc) > 0) & (last["end"] >= s["start"]),
                      F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(wider))
                      ).otherwise(F.concat(acc, F.array(apart)))

    def cut(spans: Column) -> Column:
        whole = F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), join)
        return let(whole, lambda w: F.array_join(F.transform(
            F.sequence(F.lit(0), F.size(w)), lambda i: let(
                F.coalesce(F.get(w, i - 1)["end"], F.lit(0)), lambda at: F.substring(
                    text, at + 1, F.coalesce(F.get(w, i)["start"], F.length(text)) - at))), MASK))

    return let(secret_spans(text), lambda s: F.when(F.size(s) > 0, cut(s)).otherwise(text))


def mask_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with all secrets masked and the length column, if any, kept right."""
    clean = docs.withColumn(text, masked(F.col(text)))
    if n_chars not in docs.columns:
        return clean
    length = F.length(text).cast(docs.schema[n_chars].dataType)
    return clean.withColumn(n_chars, F.coalesce(length, F.col(n_chars)))
