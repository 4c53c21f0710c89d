"""Web pages as WARC records inside ZIP packages, written and read in ranges.

A package stores two members without compressing them again:
``archive/data.warc.gz``, where each record is a gzip member of its own, and
``indexes/index.cdxj``, one line per record that says where it starts. A reader
thus finds any record by two small reads and never unpacks an archive.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveplex.llm.common import if_small, materialize
from liveplex.llm.files import Ahead, create, open_ranges
from liveplex.llm.tokens import batches

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE = 16 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Fixed parts of ZIP records: end, ZIP64 locator, ZIP64 end, directory entry, local header.
END, LOCATOR = struct.Struct("<4s4H2LH"), struct.Struct("<4sLQL")
END64, ENTRY, LOCAL = struct.Struct("<4sQ2H2L4Q"), struct.Struct("<4s6H3L5H2L"), struct.Struct("<4s5H3L2H")
FULL = 0xFFFFFFFF


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member of a ZIP file starts, and its size.

    Reads the central directory, with ZIP64 sizes where the plain fields are
    full. Compressed members are left out. Raises ValueError for other files.
    """
    size = file.size()
    tail = file.read_at(min(size, END.size + 0xFFFF), max(0, size - END.size - 0xFFFF))
    at = tail.rfind(b"PK\5\6")
    if at < 0 or len(tail) - at < END.size:
        raise ValueError("not a ZIP file")
    *_, length, start, _ = END.unpack_from(tail, at)
    place = size - len(tail) + at - LOCATOR.size
    near = file.read_at(LOCATOR.size, place) if place >= 0 else b""
    if near[:4] == b"PK\6\7":
        *_, length, start = END64.unpack(file.read_at(END64.size, LOCATOR.unpack(near)[2]))
    directory, found, at = file.read_at(length, start), {}, 0
    while at < len(directory):
        _, _, _, _, method, _, _, _, packed, full, name, extra, comment, _, _, _, local = ENTRY.unpack_from(directory, at)
        at += ENTRY.size
        title, more = directory[at:at + name].decode(), directory[at + name:at + name + extra]
        at += name + extra + comment
        while len(more) >= 4:
            kind, width = struct.unpack_from("<HH", more)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", more, 4))
                full, packed, local = (next(wide) if x == FULL else x for x in (full, packed, local))
            more = more[4 + width:]
        if not method:
            head = LOCAL.unpack(file.read_at(LOCAL.size, local))
            found[title] = local + LOCAL.size + head[-2] + head[-1], full
    return found


def _line(value: object) -> str:
    return str(value).replace("\r", "%0D").replace("\n", "%0A")


def _record(page: int | None, url: str | None, html: bytes, owner: int | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit of ``owner``'s."""
    digest = b32encode(sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if owner is None else b"")
    head = {"WARC-Type": "response" if owner is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Date": date,
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": None if owner is None else f"<urn:page:{owner}>",
            "WARC-Profile": None if owner is None else REVISIT,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {_line(v)}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, smallest: int = 0, date: str = "1970-01-01T00:00:00Z",
                   package: int = PACKAGE) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the ``path`` of each package.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the
    largest id is stored and the others refer to it. A null payload is empty. A
    null id refers to others but is never referred to. Repeated rows of a stored
    page are stored each. A package holds about ``package`` compressed bytes.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    shared = materialize(rows.where(F.octet_length("html") >= smallest).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max("page_id").alias("owner")).where("n > 1").drop("n"))
    owner = F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner"))
    ready = rows.join(if_small(shared), "digest", "left").select("page_id", "url", "html", owner.alias("owner"))

    def write(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, lines = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            path = f"{folder}/pages-{uuid4().hex}.wacz"
            with create(path) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr(DATA, data.getvalue())
                archive.writestr(INDEX, "".join(lines))
            data.seek(0)
            data.truncate()
            lines.clear()
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in source:
            for page, url, html, other in zip(*batch.columns):
                page, url, at = page.as_py(), url.as_py(), data.tell()
                data.write(gzip.compress(_record(page, url, html.as_py(), other.as_py(), date), 4, mtime=0))
                place = {"url": url, "filename": DATA, "offset": at, "length": data.tell() - at}
                lines.append(f"{_line(url or '-').replace(' ', '%20')} {date} {json.dumps(place)}\n")
                if data.tell() >= package:
                    yield close()
        if lines:
            yield close()

    return materialize(ready.mapInArrow(write, "path string"))


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of an uncompressed WARC record and its payload, without HTTP headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_package(path: str) -> Iterator[tuple]:
    """Each record of a package: page, url, type, page referred to, digest and payload."""
    page = lambda x: int(x[10:-1]) if x and x[10:-1] else None
    with open_ranges(path) as file:
        stored = members(file)
        at, size = stored[INDEX]
        source = Ahead(file)
        # Only "\n" ends a line: URLs may hold other characters that splitlines() splits at.
        for line in filter(None, file.read_at(size, at).decode().split("\n")):
            place = json.loads(line.split(" ", 2)[2])
            start = stored[place["filename"]][0] + place["offset"]
            fields, payload = parse_record(gzip.decompress(source.read(start, place["length"])))
            yield (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                   page(fields.get("WARC-Refers-To")), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                   payload if fields["WARC-Type"] == "response" else None)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages whose ``path`` is given.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``
    (base32 SHA-1 of the full payload) and ``payload`` (null for a revisit).
    """
    names = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload": pa.binary()}

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches((row for batch in source for path in batch.column(0).to_pylist()
                            for row in read_package(path)), pa.schema(names.items()))

    return packages.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                     "payload_digest string, payload binary")


def payload_sizes(records: DataFrame) -> DataFrame:
    """``records`` without payloads but with ``payload_bytes``; a revisit has those of its response."""
    sized = materialize(records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"))
    known = if_small(materialize(
        sized.where("record_type = 'revisit'").select("payload_digest").distinct().join(
            sized.where("record_type = 'response'"), "payload_digest").groupBy("payload_digest")
        .agg(F.max("payload_bytes").alias("full_bytes"))))
    return sized.join(known, "payload_digest", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "full_bytes")).drop("full_bytes")
