"""Web archives written and read back, on pages made up for the test."""

import gzip
from hashlib import sha256

from pyspark.sql import functions as F

from shelfwise.llm import warc
from shelfwise.llm.jobs import archive_pages

LONG = "<p>né</p>\r\n\r\nWARC/1.1\r\n" * 9000
HTML = {7: LONG, 3: LONG, 12: LONG, 1: None, 2: "", 4: "short", 5: "short", 6: "x" * 100, 8: "x" * 100, 9: "x" * 99, 10: "x" * 99}


def test_archived_pages_come_back(spark, tmp_path):
    spark.createDataFrame([(i, f"http://a.org/{i}\r\n x" if i % 2 else None, h) for i, h in HTML.items()],
                          "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archive_pages(spark, str(tmp_path)).collect()}
    first = {7: 3, 12: 3, 8: 6}
    assert got == {i: (len((h or "").encode()), sha256((h or "").encode()).hexdigest(),
                       "revisit" if i in first else "response", first.get(i)) for i, h in HTML.items()}


def test_payloads_are_streamed_in_chunks(spark, tmp_path):
    records = spark.createDataFrame([(i, h, None) for i, h in HTML.items()], "id bigint, html string, target_uri string")
    marked = warc.mark_revisits(records.withColumn("payload", F.encode("html", "UTF-8")))
    archives = warc.write_archives(marked, str(tmp_path), 1000)
    assert archives.agg(F.sum("records")).first()[0] == len(HTML)
    rows = warc.read_archives(archives, 1000).where("record_type = 'response'").orderBy("record_id", "chunk").collect()
    payloads = {}
    for r in rows:
        assert len(r.data) <= 1000 and r.chunk == len(payloads.get(r.record_id, b"")) // 1000
        payloads[r.record_id] = payloads.get(r.record_id, b"") + r.data
        assert r.payload_digest == sha256(payloads[r.record_id]).hexdigest()
        assert r.payload_bytes == len(payloads[r.record_id])
    assert payloads == {str(i): (HTML[i] or "").encode() for i in HTML if i not in (7, 12, 8)}


def test_plain_archives_and_other_records_are_read(spark, tmp_path):
    def record(kind, fields, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    data = (record("warcinfo", "", b"made up") + record("resource", "WARC-Record-ID: <urn:a>\r\n", b"plain")
            + record("response", "Content-Type: application/http; msgtype=response\r\n", http))
    (tmp_path / "a.warc").write_bytes(data)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(data))
    paths = spark.createDataFrame([(f"{tmp_path}/a.warc",), (f"{tmp_path}/b.warc.gz",)], "path string")
    got = sorted((str(r.record_id), bytes(r.data)) for r in warc.read_archives(paths).collect())
    assert got == [("None", b"body")] * 2 + [("urn:a", b"plain")] * 2


def test_odd_records(spark, tmp_path):
    payload = bytearray(b"y" * 200)
    records = spark.createDataFrame([(None, payload), (5, payload), (5, payload), (9, payload), (None, None)],
                                    "id bigint, payload binary")
    marked = warc.mark_revisits(records)
    assert sorted((str(r.id), r.payload_bytes, r.refers_to) for r in marked.collect() if r.refers_to) == [
        ("9", 200, 5), ("None", 200, 5)]
    none = warc.mark_revisits(records.limit(0)).withColumn("target_uri", F.lit(None).cast("string"))
    assert warc.read_archives(warc.write_archives(none, str(tmp_path))).count() == 0
