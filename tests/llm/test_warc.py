"""Web archives: what is written comes back, and records of foreign archives are brought together."""

import base64
import gzip
import hashlib

from sparkmine.llm import warc

PAGES = "page_id long, url string, html string, type string"
#: Made-up pages: copies, null and empty payloads, and payloads that look like the gaps and heads of records.
ROWS = [
    (1, "http://a.example/x?y=1#z", "same"), (2, "http://b.example", "same"), (9, "https://c.example/d e\r\nf: g", "same"), (3, None, None), (4, "", ""),
    (5, "http://a.example/1", "a\r\n\r\nb\r\n\r\n"), (6, "http://a.example/2", "\r\n"), (7, "http://a.example/3", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r"),
    (8, "http://a.example/4", "é漢" * 400_000), (10, "http://a.example/5", "\r\n\r"), (None, "http://a.example/6", "same"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back(spark, tmp_path):
    pages = spark.createDataFrame([(*r, "other") for r in ROWS], PAGES).repartition(3)
    for least in (0, 1, 5):
        path = str(tmp_path / f"least{least}")
        warc.write_captures(pages, path, least_bytes=least)
        captures = {r.metadata.head: r for r in warc.read_captures(spark, path).collect()}
        assert len(captures) == len(ROWS)
        ids = {r.response.record_id: name for name, r in captures.items()}
        for page_id, url, html in ROWS:
            payload = (html or "").encode()
            name = "" if page_id is None else f"page-id: {page_id}"
            equal = [i for i, _, h in ROWS if (h or "") == (html or "") and i is not None]
            revisit = len(payload) >= least and page_id != max(equal)
            response = captures[name].response
            assert (response.payload_bytes, response.payload_digest) == (len(payload), digest(payload))
            assert response.type == ("revisit" if revisit else "response")
            assert (ids[response.refers_to] == f"page-id: {max(equal)}") if revisit else (response.refers_to is None and bytes(response.payload) == payload)
            assert captures[name].request.head.startswith("GET /")
        assert captures["page-id: 1"].request.head == "GET /x?y=1 HTTP/1.1\r\nHost: a.example\r\n\r\n"


def test_repeated_rows_and_no_rows(spark, tmp_path):
    twice = spark.createDataFrame([(1, "http://a.example/", "text", "")] * 2, PAGES)
    warc.write_captures(twice, str(tmp_path / "twice"))
    assert [r.response.type for r in warc.read_captures(spark, str(tmp_path / "twice")).collect()] == ["response"]
    warc.write_captures(twice.limit(0), str(tmp_path / "none"))
    assert warc.read_captures(spark, str(tmp_path / "none")).count() == 0


def test_archive_whose_responses_name_the_requests(spark, tmp_path):
    """Some crawlers write the request first and let the other records name it.  Made-up records, a member of its own each."""

    def member(kind, name, block, **fields):
        head = [b"WARC/1.0", f"WARC-Type: {kind}".encode(), f"WARC-Record-ID: <{name}>".encode(), *(f"{k.replace('_', '-')}: {v}".encode() for k, v in fields.items())]
        return gzip.compress(b"\r\n".join(head) + f"\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")

    http = {"Content_Type": "application/http"}
    answer, request = member("response", "b", b"HTTP/1.1 200 OK\r\n\r\nhello", warc_concurrent_to="<a>", **http), member("request", "a", b"GET / HTTP/1.1\r\n\r\n", **http)
    (tmp_path / "1.warc.gz").write_bytes(member("warcinfo", "i", b"software: x\r\n") + answer)
    cut_off = gzip.compress(b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 90\r\n\r\nGET")
    (tmp_path / "2.warc.gz").write_bytes(request + member("response", "c", b"no http") + cut_off)
    got = {r.capture_id: r for r in warc.read_captures(spark, str(tmp_path)).collect()}
    assert got.keys() == {"<a>", "<c>"} and bytes(got["<c>"].response.payload) == b"no http" and got["<c>"].request is None
    assert bytes(got["<a>"].response.payload) == b"hello" and got["<a>"].request.head.startswith("GET /") and got["<a>"].metadata is None
