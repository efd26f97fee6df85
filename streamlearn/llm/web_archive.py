"""WARC web archives: captures written as linked records, and read back as one nested row per capture.

A capture is a transaction of three records: the request, the response (or a
``revisit`` that refers to an earlier response with the same payload) and
metadata. ``WARC-Concurrent-To`` headers tie them together, also across
files. Archives are gzip files with one member per record, as common web
archive tools write and expect them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved
from streamlearn.session import ship_package

#: Records that hold what a capture fetched, and those that describe it.
MAIN, BESIDE = ("response", "revisit", "resource"), ("request", "metadata")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload in a batch of records that are read.
BATCH_BYTES = 1 << 24

RECORDS = ("record_id string, record_type string, url string, date string, concurrent_to array<string>, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")
RECORD_ARROW = pa.schema([
    *((name, pa.string()) for name in ("record_id", "record_type", "url", "date")), ("concurrent_to", pa.list_(pa.string())),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ("fields", pa.map_(pa.string(), pa.string()))])


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(kind: str, capture: str | None, digest: str) -> str:
    """The same capture gets the same ids whenever and wherever it is written."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{kind} {digest} {capture}'.encode()).digest(), version=4)}>"


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member. Headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value), f"Content-Length: {len(block)}", "", ""]
    return zlib.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 4, wbits=31)


def transaction(capture: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> Iterator[bytes]:
    """The records of one capture; ``original`` is the capture whose payload it repeats, if any."""
    digest = base32_sha1(payload)
    main = record_id("response", capture, digest)
    # control characters, blanks and other letters cannot stand in a header line
    address = quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")
    place = urlsplit(address.replace("[", "%5B").replace("]", "%5D"))
    common = {"WARC-Target-URI": address, "WARC-Date": date}
    head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    http = {"WARC-Record-ID": main, **common, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if original is None:
        yield record({"WARC-Type": "response"} | http, head + payload)
    else:
        yield record({"WARC-Type": "revisit", "WARC-Profile": IDENTICAL, "WARC-Refers-To": record_id("response", original, digest)} | http, head)
    beside = lambda kind: {"WARC-Type": kind, "WARC-Record-ID": record_id(kind, capture, digest), "WARC-Concurrent-To": main, **common}
    path = (place.path or "/") + (f"?{place.query}" if place.query else "")
    yield record(beside("request") | {"Content-Type": "application/http;msgtype=request"},
                 f"GET {path} HTTP/1.1\r\nHost: {place.netloc}\r\n\r\n".encode())
    yield record(beside("metadata") | {"Content-Type": "application/warc-fields"},
                 b"" if capture is None else f"capture-id: {capture}\r\n".encode())


def with_originals(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``captures`` (``capture_id``, ``url``, ``payload``) and ``original``: the smallest id with the same payload.

    It is null for that capture itself, for payloads that occur once and for
    payloads of fewer than ``least_bytes`` bytes. Rows that repeat an id and
    its payload are equal captures. A null id is never an original.
    """
    keyed = captures.select("capture_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    # stored first, so that Spark knows its size and spares the payloads a shuffle where few are repeated
    first = saved(keyed.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
                  .agg(F.min("capture_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"), "originals")
    original = F.when(~F.col("original").eqNullSafe(F.col("capture_id")), F.col("original"))
    return keyed.join(first, "digest", "left").select("capture_id", "url", "payload", original.alias("original"))


def write_archives(captures: DataFrame, folder: str) -> int:
    """Write ``captures`` (``capture_id``, ``url``, ``payload``, ``original``) into a new folder; returns their number.

    Each task writes one archive. A task that runs again replaces its file by
    the same records, and an unfinished file never gets its final name. A null
    payload is an empty one. Times are those of writing.
    """
    ship_package(captures.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name = f"captures-{TaskContext.get().partitionId():06d}.warc.gz"
        part, out, count = f"{root}/.{uuid.uuid4().hex}", None, 0
        for batch in batches:
            for row in zip(*(batch[name] for name in ("capture_id", "url", "payload", "original"))):
                if out is None:
                    out = files.open_output_stream(part, compression=None)
                    out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
                                      "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                capture, url, payload, original = (x.as_py() for x in row)
                for data in transaction(capture, url, payload or b"", original, date):
                    out.write(data)
                count += 1
        if out is not None:
            out.close()
            files.move(part, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"captures": [count]})

    rows = captures.select(F.col("capture_id").cast("string"), "url", "payload", F.col("original").cast("string"))
    return rows.mapInArrow(run, "captures long").agg(F.sum("captures")).first()[0] or 0


def _fields(block: bytes) -> list[tuple[str, str]]:
    """``name: value`` lines, names in lower case."""
    pairs = (line.split(":", 1) for line in block.decode("utf-8", "replace").splitlines() if ":" in line)
    return [(name.strip().lower(), value.strip()) for name, value in pairs]


def parse_records(source) -> Iterator[dict]:
    """The records of one archive, a stream of uncompressed bytes. One that ends within a record is an error."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = b""
        while (line := source.readline()) not in (b"\r\n", b"\n", b""):
            head += line
        fields = _fields(head)
        headers = dict(fields)
        size = int(headers["content-length"])
        block = source.read(size)
        if len(block) < size:
            raise ValueError(f"the archive ends within record {headers.get('warc-record-id')}")
        kind, payload, inner = headers["warc-type"], None, []
        if "application/http" in headers.get("content-type", ""):
            top, _, payload = block.partition(b"\r\n\r\n")
            inner = [("start-line", top.split(b"\r\n", 1)[0].decode("utf-8", "replace")), *_fields(top.partition(b"\r\n")[2])]
        elif "application/warc-fields" in headers.get("content-type", ""):
            inner = _fields(block)
        else:
            payload = block
        known = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        revisit = kind == "revisit"
        length = dict(inner).get("content-length", "")
        yield {
            "record_id": headers.get("warc-record-id"), "record_type": kind, "url": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "concurrent_to": [value for name, value in fields if name == "warc-concurrent-to"], "refers_to": headers.get("warc-refers-to"),
            "payload_digest": known if revisit else base32_sha1(payload) if payload is not None else None,
            "payload_bytes": (int(length) if length.isdigit() else None) if revisit else None if payload is None else len(payload),
            "payload": None if revisit else payload, "fields": list(dict(inner).items())}


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives (``*.warc``, ``*.warc.gz``) of a folder; files are read as streams, one task each.

    ``payload_digest`` (SHA-1 in base32) and ``payload_bytes`` are measured on
    the payload, and taken from the headers where a revisit has none.
    ``fields`` holds the HTTP headers, or the lines of metadata. Without
    ``payloads`` that column stays null.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            files, place = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6] != "/" else path)
            rows, size = [], 0
            with files.open_input_stream(place, compression=None, buffer_size=1 << 20) as raw:
                with (gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)) as source:
                    for row in parse_records(source):
                        size += len(row["payload"] or b"") + 1000
                        rows.append(row if payloads else row | {"payload": None})
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
                            rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)

    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).select("path")
    return paths.mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its main record with its ``request`` and ``metadata`` fields.

    A record beside the main one may name it, be named by it, or name the
    request that does. Where a capture has several such records of one kind,
    the one of smallest id counts; where it has none, the field is null.
    ``records`` is read several times, so store it first if it is costly.
    """
    main = records.filter(F.col("record_type").isin(*MAIN))
    beside = records.filter(F.col("record_type").isin(*BESIDE))
    links = beside.select("record_id", F.explode("concurrent_to").alias("to")).union(
        main.select(F.explode("concurrent_to"), "record_id")).distinct()
    via = links.select(F.col("record_id").alias("to"), F.col("to").alias("further"))
    owners = links.join(via, "to", "left").select("record_id", F.coalesce("further", "to").alias("capture")).distinct()
    of_kind = lambda kind: F.min_by("fields", F.when(F.col("record_type") == kind, F.col("record_id"))).alias(kind)
    described = beside.select("record_id", "record_type", "fields").join(owners, "record_id").groupBy("capture").agg(*map(of_kind, BESIDE))
    return main.join(described, F.col("record_id") == F.col("capture"), "left").drop("capture", "concurrent_to")
