"""Near duplicates, passages, packing, token files, archives and search against plain Python."""

import random
import sys
import zipfile
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from liveplex.llm import archives, files, packing, passages, records, simhash, tokens, topk
from liveplex.llm.common import F
from liveplex.llm.queries import _tokenizer
from tests.llm.data import documents, frame

BYTES, WORDS = _tokenizer("byte_bpe_50k.json"), _tokenizer("word_bpe_49k.json")


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, near):
    """Smallest member reachable, by trying all pairs."""
    found = {}
    for start in sorted(values):
        if start not in found:
            todo = [start]
            while todo:
                x = todo.pop()
                if x not in found:
                    found[x] = start
                    todo += [y for y in values if y not in found and near(x, y)]
    return found


def test_near_duplicates_equal_brute_force(spark):
    rows = documents()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    want = roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == want[r["doc_id"]]
    left = [r["doc_id"] for r in simhash.drop_near_duplicates(frame(spark, rows)).collect()]
    assert Counter(left) == Counter([*set(want.values()), None])


@pytest.mark.parametrize("bucket", [4096, 3])
def test_links_join_what_chains_of_near_fingerprints_join(spark, bucket):
    rnd, values = random.Random(5), set()
    for _ in range(40):
        x = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 25)):
            values.add(x - (1 << 64) if x >> 63 else x)
            for _ in range(rnd.randint(1, 3)):
                x ^= 1 << rnd.randrange(64)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), bucket=bucket)
    found = dict(simhash.components(links).collect())
    want = roots(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == want


def test_masks_cover_every_pair_of_bits():
    everything = (1 << 64) - 1
    for free in [everything, *(everything & ~m for m in simhash.covering_masks(everything))]:
        masks = simhash.covering_masks(free)
        bits = [1 << b for b in range(64) if free >> b & 1]
        assert all(any(not m & (a | b) for m in masks) for a in bits for b in bits)


def repeated(rows, length, keep_first):
    """Bytes covered by strings of ``length`` bytes that start elsewhere, too."""
    seen = defaultdict(list)
    for n, text in enumerate(rows):
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]].append((n, i))
    gone = [np.zeros(len(t), bool) for t in rows]
    for places in seen.values():
        for n, i in places[keep_first:] if len(places) > 1 else ():
            gone[n][i:i + length] = True
    return gone


@pytest.mark.parametrize("length,gram,bucket,keep_first", [
    (400, 100, 4096, False), (400, 100, 4096, True), (60, 16, 4096, False), (60, 16, 1, False), (60, 16, 1, True), (9, 4, 4096, False)])
def test_repeats_equal_brute_force(spark, length, gram, bucket, keep_first):
    rows = sorted((r for r in {r[0]: r for r in documents()}.values() if r[0] is not None), key=lambda r: r[0])
    rows = [r for r in rows if r[0] < 100 or r[1] is None or len(r[1]) < 5000]
    rows.append((500, "ab" * 700, None, None, 0))
    texts = [(r[1] or "").encode() for r in rows]
    want = {r[0]: (len(t), bytes(np.frombuffer(t, np.uint8)[~g]))
            for r, t, g in zip(rows, texts, repeated(texts, length, keep_first))}
    found = passages.remove_repeats(frame(spark, rows), length, gram, keep_first, bucket).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in found} == want
    for r in found:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["spans"])


def test_repeated_rows_are_repeats(spark):
    text = " ".join(f"w{i}" for i in range(200))
    found = passages.remove_repeats(frame(spark, [(1, text, None, None, 0)] * 2 + [(None, None, None, None, 0)]), keep_first=False)
    assert sorted(len(r["kept"]) for r in found.collect()) == [0, 0, 0] and found.count() == 3


def test_remembered_words_give_the_tokenizers_ids():
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(" \n\t'stabéΣ1.\x1c\xa0　漢<|>́") for _ in range(30)) for _ in range(2000)]
    for path in (BYTES, WORDS):
        own, plain = tokens.Encoder(tokens.definition(path)), Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        texts += ["a <|endoftext|> b", "it's 12th-c. café's, caféж's", ""]
        for text, ids in zip(texts, own.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def encoded(path, text, end):
    tokenizer = Tokenizer.from_file(path)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_sequences_hold_every_token_once(spark):
    rows = documents()
    found = packing.pack(frame(spark, rows), WORDS, 0, length=256, open_bins=8).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for name, text in {r[0]: r[1] for r in rows if r[0] != 3}.items():
        want = encoded(WORDS, text, 0)
        assert sorted(pieces[name]) == [(i // 256, i, want[i:i + 256]) for i in range(0, len(want), 256)]
    assert len(pieces[3]) == 2 * len({p[0] for p in pieces[3]})
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.1 * sum(r["length"] for r in found) / 256 + 8


def test_fullest_bin_closes_first():
    bins = packing.Bins(10, 2)
    closed = [b for n in (6, 7, 9) for b in bins.add((n,))]
    assert closed == [[(7,)]] and sorted(map(len, bins.rest())) == [1, 1]


def test_token_files_round_trip(spark, tmp_path):
    rows = documents()
    written = records.write_records(frame(spark, rows), str(tmp_path), BYTES, 2)
    found = records.read_records(written).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    starts = sorted(found, key=lambda r: r["start"])
    assert [r["doc_id"] for r in starts] == [r[0] for r in order]
    at = 0
    for r, row in zip(starts, order):
        assert r["start"] == at and np.frombuffer(r["ids"], "<u4").tolist() == encoded(BYTES, row[1], 2)
        at += r["n_tokens"]
    file = max(written.collect(), key=lambda f: f["n_docs"])
    plain = list(records.read_file(file["path"], file["width"]))
    mixed = records.read_file(file["path"], file["width"], np.array([2, 0]))
    assert [x[:2] for x in mixed] == [plain[2][:2], plain[0][:2]]
    with open(file["path"], "r+b") as data:
        data.seek(40)
        data.write(b"\xff\xff\xff")
    with pytest.raises(ValueError):
        list(records.read_file(file["path"], file["width"]))


PAGES = [(1, "http://a.example/\r\n x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "v", "<p>é</p>"),
         (6, "w", "x" * 100000), (7, "w", "\r\n\r\nbody\r\n\r\n"), (8, "w", "short"), (9, "w", "short"),
         # A made-up URL with all characters that Python, but no index, ends a line at.
         (10, "http://b.example/\v\f\x1c\x1d\x1e\x85\u2028\u2029x", "<p>ends</p>")]


@pytest.mark.parametrize("smallest,package", [(0, 1 << 20), (6, 1)])
def test_archived_pages_round_trip(spark, tmp_path, smallest, package):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    written = archives.write_packages(df, str(tmp_path), smallest, package=package)
    found = {r["page_id"]: r for r in archives.read_packages(written).collect()}
    sizes = {r["page_id"]: r["payload_bytes"] for r in archives.payload_sizes(archives.read_packages(written)).collect()}
    assert found[10]["url"] == PAGES[-1][1]
    for page, _, html in PAGES:
        data = (html or "").encode()
        owner = max(p for p, _, h in PAGES if (h or "").encode() == data and p)
        r, refers = found[page], owner if owner != page and len(data) >= smallest else None
        assert (r["refers_to"], r["record_type"]) == (refers, "revisit" if refers else "response")
        assert r["payload_digest"] == b32encode(sha1(data).digest()).decode() and sizes[page] == len(data)
        assert r["payload"] == (None if refers else data)
    assert archives.read_packages(archives.write_packages(df.limit(0), str(tmp_path))).count() == 0


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = str(tmp_path / "x.zip")
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("first", b"a" * 50)
        archive.writestr("packed", b"b" * 50, zipfile.ZIP_DEFLATED)
        archive.writestr("second", b"c" * 60)
        archive.comment = b"a comment"
    with files.open_ranges(path) as file:
        found = archives.members(file)
        assert {k: file.read_at(n, at) for k, (at, n) in found.items()} == {"first": b"a" * 50, "second": b"c" * 60}
    (tmp_path / "y").write_bytes(b"no archive")
    with files.open_ranges(str(tmp_path / "y")) as file, pytest.raises(ValueError):
        archives.members(file)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 150)
    monkeypatch.setattr(topk, "QUERIES", 10)
    rnd = np.random.default_rng(2)
    rows = [(i, rnd.normal(0, 0.2, 16).round(1).tolist()) for i in range(500)]
    rows += [(500, None), (501, [None] * 16), (502, [float("nan")] * 16), (503, [float("inf")] * 16), (None, [0.1] * 16), (520, [])]
    rows += [(i, rows[0][1]) for i in range(600, 640)] + [rows[7]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    found = defaultdict(list)
    for r in topk.top_k(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"], r["rank"]))
    fine = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i is not None and v is not None and all(
        x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in fine if i % 20 == 0):
        dot = lambda v: int(v @ fine[q]) if len(v) and len(fine[q]) else 0
        best = sorted((-dot(v), i) for i, v in fine.items() if i != q)[:20]
        assert found.pop(q) == [(i, -s, n + 1) for n, (s, i) in enumerate(best)]
    assert not found and topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_search_scores_vectors_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 40)
    rnd = np.random.default_rng(5)
    rows = [(i, rnd.normal(0, 1, 8).round(2).tolist()) for i in range(90)]
    for i, size in enumerate([3e6, -3e6, 1e12, 1e12, -1e12, 1e38, 1.7e308]):
        rows.append((100 + i, [size, *rnd.normal(0, 1, 7).tolist()]))
        rows.append((200 + i, [size, 1.0 - size, *rnd.normal(0, 1, 6).tolist()]))
    found = defaultdict(list)
    for r in topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                        F.col("vec_id") % 2 == 0, 7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: [int(min(max(x * 64, -sys.float_info.max), sys.float_info.max) // 1) for x in v] for i, v in rows}
    for q in (i for i in whole if i % 2 == 0):
        score = lambda v: max(min(sum(a * b for a, b in zip(v, whole[q])), 2 ** 63 - 1), -2 ** 63)
        best = sorted((-score(v), i) for i, v in whole.items() if i != q)[:7]
        assert found.pop(q) == [(i, -s) for s, i in best]
    assert not found


def test_equal_passages_share_anchors_and_anchors_are_sparse():
    rnd = random.Random(4)
    prose = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n)).encode()
    shared = prose(3000)
    found = [passages.blocks(prose(n) + shared) for n in (1000, 1777)]
    anchors = [{int(a) for a in x[0]} for x in found]
    assert all(len(x[0]) < 60 for x in found) and len(anchors[0] & anchors[1]) > 10
