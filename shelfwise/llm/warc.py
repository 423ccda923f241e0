"""Web archives (WARC 1.1) written and read as tables of payload chunks.

A payload is a run of rows, one per chunk, numbered from 0.  Each row carries the
digest and the size of the payload up to its end, so the last one describes the
whole payload, and no task ever holds more of a record than a chunk.  Payloads
that repeat are stored once; the other records revisit the first.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 28
LEAST_REVISIT_BYTES = 100
SALTS = 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, records bigint"
CHUNKS = ("record_id string, target_uri string, record_type string, refers_to string, chunk bigint, data binary, "
          "payload_bytes bigint, payload_digest string, last boolean")


def mark_revisits(records: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` (hex SHA-256) and ``refers_to``:
    the lowest ``id`` with the same payload, or null for that record itself and
    for payloads under ``least_bytes``.

    ``records`` has ``id`` and ``payload`` (binary; null is empty).  A record
    without an id revisits one that has an id; records with equal ids don't
    revisit each other.  The records of one payload are dealt to several tasks.
    """
    sized = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumns({
        "payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha2("payload", 256),
        "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")})
    firsts = sized.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select(
        "payload_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    other = F.coalesce(F.col("id") != F.col("first"), F.col("first").isNotNull())
    return sized.join(firsts, ["payload_digest", "salt"], "left").withColumn(
        "refers_to", F.when(other, F.col("first"))).drop("first", "salt")


def _head(record: dict, date: str) -> bytes:
    """The lines before the payload: those of WARC, then those of HTTP."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % record["payload_bytes"])
    revisit = record["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{'' if record['id'] is None else record['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((record["target_uri"] or "").split()) or None,
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Refers-To": f"<urn:record:{record['refers_to']}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else record["payload_bytes"]),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def write_archives(records: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write the records to gzipped archives in ``folder``, which all machines
    share, and return the ``path`` of each archive with its number of ``records``.

    ``records`` comes from ``mark_revisits``; a column ``target_uri`` is kept.
    An archive is closed after ``ARCHIVE_BYTES``.  A task that is run again
    writes new files, and only those of the run that counted are returned.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("stored") - 1, F.lit(0)), F.lit(chunk_bytes))
    chunks = records.withColumn("stored", stored).select(
        "id", "target_uri", "refers_to", "payload_bytes", "payload_digest",
        F.floor((F.octet_length("stored") - 1) / chunk_bytes).alias("last"),
        F.posexplode(F.transform(starts, lambda at: F.substring("stored", at + 1, F.lit(chunk_bytes)))).alias(
            "chunk", "data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        out, name, count = None, "", 0
        for batch in batches:
            for row in range(batch.num_rows):
                record = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if record["chunk"] == 0:
                    if out is None:
                        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    member, digest = zlib.compressobj(wbits=31), sha256()
                    out.write(member.compress(_head(record, date)))
                digest.update(record["data"])
                out.write(member.compress(record["data"]))
                if record["chunk"] < record["last"]:
                    continue
                if record["refers_to"] is None and digest.hexdigest() != record["payload_digest"]:
                    raise ValueError(f"the chunks of record {record['id']} don't make up its payload")
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    names = chunks.mapInArrow(write, ARCHIVES)
    return saved(names.withColumn("path", F.concat(F.lit(folder.rstrip("/") + "/"), F.col("path"))), "archives")


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class _Block(io.RawIOBase):
    """The next ``size`` bytes of a stream."""

    def __init__(self, stream: io.BufferedIOBase, size: int):
        self.stream, self.left = stream, size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.stream.read(min(len(buffer), self.left))
        self.left -= len(data)
        buffer[:len(data)] = data
        return len(data)


def _bare(name: str | None) -> str | None:
    return name.strip("<>").removeprefix("urn:record:") if name else None


def read_records(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of all response, revisit and resource records of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        warc = _fields(stream)
        block = io.BufferedReader(_Block(stream, int(warc["content-length"])))
        if warc.get("warc-type") in ("response", "revisit", "resource"):
            http = {}
            if warc.get("content-type", "").startswith("application/http"):
                block.readline()
                http = _fields(block)
            digest, size, chunk = sha256(), 0, 0
            data = block.read(chunk_bytes)
            while True:
                digest.update(data)
                size += len(data)
                after = block.read(chunk_bytes)
                row = {"record_id": _bare(warc.get("warc-record-id")), "target_uri": warc.get("warc-target-uri"),
                       "record_type": warc["warc-type"], "refers_to": _bare(warc.get("warc-refers-to")),
                       "chunk": chunk, "data": data, "payload_bytes": size, "payload_digest": digest.hexdigest(),
                       "last": not after}
                if warc["warc-type"] == "revisit":  # the payload is elsewhere; the headers describe it
                    row["payload_bytes"] = int(http["content-length"]) if "content-length" in http else None
                    row["payload_digest"] = warc.get("warc-payload-digest", "").rpartition(":")[2] or None
                yield row
                if not after:
                    break
                data, chunk = after, chunk + 1
        while block.read(chunk_bytes):
            pass


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives given by ``path``, gzipped or plain: one row
    per chunk, with ``data`` and, up to its end, ``payload_bytes`` and
    ``payload_digest``; ``last`` marks the end of a payload.

    A revisit is one row without data, with the size and digest of the payload
    it refers to.  An empty payload is one row with empty data.  Each archive is
    read by one task as a stream.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("chunk", pa.int64()), ("data", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as source:
                    stream = io.BufferedReader(source, CHUNK_BYTES)
                    if stream.peek(2)[:2] == b"\x1f\x8b":
                        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                    held, size = [], 0
                    for row in read_records(stream, chunk_bytes):
                        held.append(row)
                        size += 500 + len(row["data"])
                        if size >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, CHUNKS)
