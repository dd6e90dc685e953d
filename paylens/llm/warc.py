"""WARC archives of web pages: writing with duplicates as revisits, and sequential reading.

An archive is a series of gzip members with one record each.  Tasks write and
read the files themselves through Arrow's file systems, so the archive folder
must have a scheme that both Spark and Arrow open (``file``, ``hdfs``, ``s3``).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import attach, chunks_of, new_folder, stored

READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in bare upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, uri: str, page: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names its response."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


class _Member:
    """The inflated bytes of one gzip member at a time, read from the file as needed."""

    def __init__(self, file):
        self.file, self.rest = file, b""

    def next(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.rest = self.rest or self.file.read(READ_BYTES)
        self.unzip, self.ready = zlib.decompressobj(31), bytearray()
        return bool(self.rest)

    def _more(self) -> bool:
        if self.unzip.eof:
            return False
        data = self.rest or self.file.read(READ_BYTES)
        if not data:
            raise ValueError("the archive ends inside a record")
        self.ready += self.unzip.decompress(data, READ_BYTES)
        self.rest = self.unzip.unconsumed_tail or self.unzip.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                raise ValueError("a record has no end of header")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def finish(self) -> None:
        while self._more():
            pass
        if self.ready:
            raise ValueError("a record is longer than its Content-Length")


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, in file order.

    Memory holds one record and one read of ``READ_BYTES``.  A truncated or
    misframed record, or one whose block digest is wrong, is an error.
    """
    member = _Member(file)
    while member.next():
        lines = member.until(b"\r\n\r\n").decode().split("\r\n")
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:] if x)}
        block = member.take(int(head["content-length"]))
        if member.take(4) != b"\r\n\r\n":
            raise ValueError("a record does not end after its Content-Length")
        member.finish()
        if head.get("warc-block-digest", "sha1:" + digest(block)) != "sha1:" + digest(block):
            raise ValueError(f"wrong block digest in {head.get('warc-record-id')}")
        yield head, block


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, key: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write one archive per partition under ``folder``; returns stored ``path, records``.

    Of pages with equal payloads of at least ``revisit_bytes``, that with the
    smallest key is a response and the others revisit it.  A null payload is
    empty, a null url is empty; rows that repeat the smallest key are responses
    too.  A row without a key is never a response's target.  A task that is
    retried writes another file, and only files listed in the result count.
    """
    rows = pages.select(
        F.col(key).cast("string").alias("page"), F.col(key).alias("order"),
        F.coalesce(F.col(url), F.lit("")).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha", F.unhex(F.sha1("payload")))
    shared = stored(
        rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha")
        .agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 AND first IS NOT NULL").select("sha", "first"), "payloads")
    marked = attach(rows, shared, ["sha"]).select(
        "page", "url", "payload",
        F.when(~F.col("order").eqNullSafe(F.col("first")), F.col("first").cast("string"))
        .alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for part in chunks_of(batch):
                    for page, uri, payload, target in zip(*(c.to_pylist() for c in part.columns)):
                        out.write(record("revisit" if target is not None else "response", uri,
                                         "" if page is None else page, payload, target))
                        count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stored(marked.mapInArrow(write, "path string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives: ``page, url, payload, payload_bytes,
    payload_digest, record_type, refers_to``.

    ``payload`` is null for a revisit; its size and digest are those of the
    response that it names.  A response whose payload digest is wrong is an error.
    """
    files = archives.select("path").where("records > 0")
    names = ["page", "url", "payload", "payload_bytes", "payload_digest", "record_type",
             "refers_to"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.binary(), pa.int64(),
                                        pa.string(), pa.string(), pa.string()])))

    def parsed(head: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        whole = head["warc-type"] == "response"
        if whole and (len(payload) != size or digest(payload) != stated):
            raise ValueError(f"wrong payload in {head['warc-record-id']}")
        page, target = (re.sub(r"^<urn:page:|>$", "", head.get(k, "")) or None
                        for k in ("warc-record-id", "warc-refers-to"))
        return (page, head["warc-target-uri"], payload if whole else None, size, stated,
                head["warc-type"], target)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                with system.open_input_stream(path, compression=None) as file:
                    for head, block in read_records(file):
                        held.append(parsed(head, block))
                        size += len(block) + 500
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], names)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], names)

    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page string, url string, payload binary, payload_bytes long, "
              "payload_digest string, record_type string, refers_to string")


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives, read these back, and report each record."""
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "warc")
    found = read_archives(spark, write_archives(pages, folder), folder)
    return found.select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
