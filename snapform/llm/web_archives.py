"""Web archives (WARC) packed in ZIP files: writing them, and reading single records.

A package holds a record file and an index as stored, uncompressed members, so a
record's bytes lie in the package as they are. The reader takes the ZIP directory from
the end of a package, finds the members, and reads an index entry's record as one byte
range; nothing is extracted. Both directions run in Spark tasks, on any store that
Spark writes to and Arrow's file systems read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapform.session import fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 32 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY_SCHEMA = "path string, url string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP header, with the
    length of the payload, and leaves the payload to the response it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + packer.flush()


def package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP file of (url, record) pairs with their index. Its comment is a line end."""
    at, index = 0, []
    for url, data in records:
        index.append(f"{quote(url or '')} {json.dumps({'offset': at, 'length': len(data)})}\n")
        at += len(data)
    with zipfile.ZipFile(out := io.BytesIO(), "w", zipfile.ZIP_STORED) as z:
        z.writestr(RECORDS, b"".join(data for _, data in records))
        z.writestr(INDEX, "".join(sorted(index)))
        z.comment = b"\n"
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str, revisit_from_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for every page into packages under a new folder.

    Of pages with equal payloads of at least `revisit_from_bytes`, the one with the
    largest id is stored and the others refer to it; if none has an id, all are stored. A
    null html is an empty payload."""
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    stored = own.where(F.octet_length("html") >= revisit_from_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"))
    refers = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    joined = own.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def packages(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                page_id, url, html, digest, refers_to = (v.as_py() for v in row)
                name = base64.b32encode(bytes.fromhex(digest)).decode()
                held.append((url, record(page_id, url, html.encode(), name, refers_to, date)))
                size += len(held[-1][1])
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([package(held)[:-1]])], ["package"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([package(held)[:-1]])], ["package"])

    # Spark's text writer ends each row with a line end: the package's last byte. One row
    # is one file, so packages get Spark's atomic commits on every store.
    (
        joined.mapInArrow(packages, "package binary").select(F.col("package").cast("string"))
        .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(folder)
    )


def open_ranges(path: str):
    """A file that reads any byte range, from the URI of any store Arrow knows."""
    store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")
    return store.open_input_file(name)


def directory(file) -> dict[str, tuple[int, int]]:
    """Offset and size in the file of every stored member of a ZIP file.

    Reads the end record, with its ZIP64 form where numbers do not fit in it, and the
    central directory. Raises ValueError if there is none."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := file.read_at(20, locator))[:4] == b"PK\6\7":
        length, start = struct.unpack_from("<QQ", file.read_at(56, struct.unpack_from("<Q", found, 8)[0]), 40)
    entries, at, members = file.read_at(length, start), 0, {}
    while entries[at : at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + n_name].decode()
        extra, x = entries[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while x + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, x)
            if kind == 1:  # the 64-bit forms, in this order, of those fields that are full
                big = iter(struct.unpack_from(f"<{n // 8}Q", extra, x + 4))
                full = next(big) if full == 0xFFFFFFFF else full
                packed = next(big) if packed == 0xFFFFFFFF else packed
                header = next(big) if header == 0xFFFFFFFF else header
            x += 4 + n
        if method == zipfile.ZIP_STORED:
            members[name] = (header, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def member_start(file, header: int) -> int:
    """Where a member's bytes begin, after its local header."""
    n_name, n_extra = struct.unpack("<HH", file.read_at(4, header + 26))
    return header + 30 + n_name + n_extra


def index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """`path`, `url`, `offset`, `length` of every record in the packages of a folder, as
    their indexes have them. Filter it to read only some records.

    A package may come from elsewhere: it can have several indexes (`.cdx`, `.cdxj`) and record
    files, whose lines name the file they mean, have a time after the URL and numbers as text."""
    files = spark.read.format("binaryFile").load(folder).select("path")

    def entries(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_ranges(path) as file:
                    members = directory(file)
                    lines = [
                        line for name, (header, size) in members.items() if name.endswith((".cdx", ".cdxj"))
                        for line in file.read_at(size, member_start(file, header)).decode().splitlines() if "{" in line
                    ]
                    starts = {
                        name.rpartition("/")[2]: member_start(file, header)
                        for name, (header, _) in members.items() if name.endswith((".warc", ".warc.gz"))
                    }
                only = next(iter(starts)) if len(starts) == 1 else None
                found = [(line.partition(" ")[0], json.loads(line[line.index("{") :])) for line in lines]
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(found)), pa.array([x.get("url", url) for url, x in found], pa.string()),
                    pa.array([starts[x.get("filename", only).rpartition("/")[2]] + int(x["offset"]) for _, x in found], pa.int64()),
                    pa.array([int(x["length"]) for _, x in found], pa.int64()),
                ], ["path", "url", "offset", "length"])

    return files.mapInArrow(entries, ENTRY_SCHEMA)


def parse_record(data: bytes) -> dict:
    """The page, payload and links of one record. A digest in the header of a response must
    be that of its payload. Records written elsewhere have no page number."""
    head, _, block = (zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = re.search(rb"(?i)Content-Length: *(\d+)", http)
    size, response = int(told[1]) if told else len(payload), fields["WARC-Type"] == "response"
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    digest = fields.get("WARC-Payload-Digest", own).removeprefix("sha1:")
    if response and (len(payload) != size or own != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")

    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    return {
        "page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
        "payload": payload if response else None, "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": None if response else page(fields.get("WARC-Refers-To")),
    }


def read_records(entries: DataFrame) -> DataFrame:
    """The records of index entries, each read as one byte range of its package."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def records(batches):
        path, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = []
                for x in batch.slice(at, 100).to_pylist():
                    if x["path"] != path:
                        path, file = x["path"], open_ranges(x["path"])
                    rows.append(parse_record(file.read_at(x["length"], x["offset"])))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in kinds.items()], list(kinds))

    return entries.select("path", "offset", "length").mapInArrow(records, RECORD_SCHEMA)


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes all pages as archives into a new folder and returns the records read back."""
    folder = folder or fresh_dir(spark, "archives")
    write_archives(pages, folder)
    return read_records(index_entries(spark, folder))
