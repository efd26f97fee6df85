"""Web archives: exact round trips, revisits, and records tied together in other ways than our own."""

import gzip

import pytest

from streamlearn.llm import web_archive
from streamlearn.session import work_folder

SCHEMA = "capture_id long, url string, payload binary"
#: Made-up pages: null and empty payloads, copies, a payload with record-like lines, odd addresses, a repeated row, a null id.
TRAP = b"a\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
ROWS = [(7, "http://a.example/x?y=1", b"same"), (3, "http://b.example", b"same"), (9, None, b"same"), (4, "http://c.example/\r\nX: 1", TRAP),
        (5, "http://d.example/ä [1]", None), (6, "", b""), (8, "http://e.example", bytes(range(256)) * 4000), (8, "http://e.example", bytes(range(256)) * 4000),
        (None, "http://f.example", b"no id")]


def round_trip(spark, rows, **options):
    folder = work_folder(spark, "archive-test")
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert web_archive.write_archives(web_archive.with_originals(frame, **options), folder) == len(rows)
    return web_archive.read_records(spark, folder)


def test_captures_come_back(spark):
    records = round_trip(spark, ROWS)
    captures = web_archive.captures(records).collect()
    assert len(captures) == len(ROWS)
    ids = {r.record_id: r.metadata.get("capture-id") for r in captures}
    first = {b"same": 3, b"": 5}
    for row in captures:
        capture = int(row.metadata["capture-id"]) if row.metadata else None
        payload = {i: p or b"" for i, _, p in ROWS}[capture]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == web_archive.base32_sha1(payload)
        assert row.request["start-line"].startswith("GET /")
        if first.get(payload, capture) == capture:
            assert (row.record_type, bytes(row.payload), row.refers_to) == ("response", payload, None)
        else:
            assert (row.record_type, row.payload, ids[row.refers_to]) == ("revisit", None, str(first[payload]))


def test_small_payloads_are_no_revisits_and_empty_table(spark):
    kinds = [r.record_type for r in web_archive.captures(round_trip(spark, ROWS, least_bytes=5)).collect()]
    assert kinds == ["response"] * len(ROWS)
    assert web_archive.captures(round_trip(spark, [])).count() == 0


def test_records_linked_by_request_in_plain_file(spark, tmp_path):
    # A made-up archive in which the response names its request, and the metadata names the request too, in another file.
    def record(kind, own, other, content_type, block):
        link = f"WARC-Concurrent-To: {other}\r\n" if other else ""
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {own}\r\n{link}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http = "application/http"
    (tmp_path / "one.warc").write_bytes(record("request", "<r>", None, http, "GET / HTTP/1.1\r\nHost: h\r\n\r\n")
                                        + record("response", "<a>", "<r>", http, "HTTP/1.1 200 OK\r\n\r\nbody"))
    with gzip.open(tmp_path / "two.warc.gz", "wb") as out:
        out.write(record("metadata", "<m>", "<r>", "application/warc-fields", "hops: 2\r\n") + record("resource", "<b>", None, "text/plain", "alone"))
    rows = {r.record_id: r for r in web_archive.captures(web_archive.read_records(spark, str(tmp_path))).collect()}
    assert (bytes(rows["<a>"].payload), rows["<a>"].request["host"], rows["<a>"].metadata) == (b"body", "h", {"hops": "2"})
    assert (bytes(rows["<b>"].payload), rows["<b>"].request, rows["<b>"].metadata) == (b"alone", None, None)


def test_cut_off_archive_is_an_error(tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nshort")
    with open(tmp_path / "cut.warc", "rb") as source, pytest.raises(ValueError, match="ends within"):
        list(web_archive.parse_records(source))
