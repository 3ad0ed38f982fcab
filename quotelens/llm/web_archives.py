"""Web archives: pages as WARC records inside ZIP packages, written and read by Spark tasks.

A package holds ``archive/pages.warc`` and ``indexes/index.cdxj``, both stored uncompressed, so a
record is one byte range of the package. Pages with equal payloads are written once; the others
become revisit records that refer to it.

Packages are written through Spark's text writer, which publishes them atomically on any storage.
It ends every value with a line feed: that is the last byte of each WARC record, and the
one-byte comment of the ZIP directory.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.tables import read_corpus, stored
from quotelens.llm.zip_ranges import BadArchive, StoredArchive, StoredArchiveWriter
from quotelens.session import run_dir

PACKAGE_BYTES = 32 << 20  # a package is closed once it exceeds this; one record is never split
SHARED_PAYLOAD_BYTES = 1000  # shorter payloads are always written out
READ_BYTES = 1 << 20  # read from storage at a time, so that neighbouring records share a request
GZIP = b"\x1f\x8b"
WARC_MEMBER, INDEX_MEMBER = "archive/pages.warc", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    text = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response, or a revisit without payload when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Target-URI: {quote(url or '', safe=_URL_SAFE)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_SAFE = "%:/?#[]@!$&'()*+,;=~"


def _headers(data: bytes) -> tuple[str, dict[str, str], int]:
    """First line, headers by lower-case name, and where the body begins."""
    end = data.index(b"\r\n\r\n")
    first, *lines = data[:end].decode().split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.lower(): value.strip() for name, _, value in pairs}, end + 4


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from the bytes of one record. Sizes and digests of
    responses are taken from the payload itself, those of revisits from their headers."""
    version, warc, body = _headers(data)
    if not version.startswith("WARC/"):
        raise BadArchive("not a WARC record")
    block = data[body : body + int(warc["content-length"])]
    _, http, at = _headers(block)
    own = {"page_id": _page_id(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"]}
    if own["record_type"] == "revisit":
        digest = warc["warc-payload-digest"].removeprefix("sha1:")
        return own | {"payload": None, "payload_bytes": int(http["content-length"]), "payload_digest": digest, "refers_to": _page_id(warc["warc-refers-to"])}
    payload = block[at:]
    return own | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "refers_to": None}


def _consecutive_records(stream: BinaryIO) -> Iterator[bytes]:
    while first := stream.readline():
        if first == b"\r\n":
            continue
        head = [first]
        while head[-1] not in (b"\r\n", b""):
            head.append(stream.readline())
        _, warc, _ = _headers(b"".join(head))
        size = int(warc["content-length"]) + 4
        block = stream.read(size)
        if len(block) < size:
            raise BadArchive("a WARC member ends within a record")
        yield b"".join(head) + block


def package_records(archive: StoredArchive) -> Iterator[bytes]:
    """The records of all WARC members: by the package's indexes, or one after another without any.

    Records or members compressed by gzip (.warc.gz) are unpacked. A member that the ZIP archive itself
    compressed has no byte ranges and raises ``BadArchive``.
    """
    indexes = [m for m in archive.members if m.startswith("indexes/") and m.endswith((".cdxj", ".cdx"))]
    for index in indexes:
        for line in archive.read(index).decode().splitlines():
            if line.strip():
                entry = json.loads(line[line.index("{") :])
                record = archive.read(f"archive/{entry['filename']}", int(entry["offset"]), int(entry["length"]))
                yield gzip.decompress(record) if record[:2] == GZIP else record
    if indexes:
        return
    for name in [m for m in archive.members if m.startswith("archive/") and m.endswith((".warc", ".warc.gz"))]:
        member = BufferedReader(archive.open(name), READ_BYTES)
        yield from _consecutive_records(gzip.GzipFile(fileobj=member) if member.peek(2)[:2] == GZIP else member)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: of equal payloads of at least 1000 bytes, the page
    with the largest id keeps the payload and the others refer to it. A null page counts as empty."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).alias("_bytes"))
    shared = digests.where(F.col("_bytes") >= SHARED_PAYLOAD_BYTES).groupBy("payload_digest")
    shared = stored(shared.agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "archive-payloads")
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    refers_to = F.when(~F.col("_kept").eqNullSafe(F.col("page_id")), F.col("_kept"))
    return own.join(shared, "payload_digest", "left").withColumn("refers_to", refers_to).drop("_kept")


def write_packages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", package_bytes: int = PACKAGE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as ZIP packages below ``path``, which must not exist.

    ``date`` is the capture time that records state. Each row becomes a record of its own, also where ids
    repeat or are null; a record is as long as its page, and a null page is empty."""

    def package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, part, zipped = TaskContext.get().partitionId(), 0, 0, None
        index: list[str] = []

        def row(data: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f"{task:06d}-{number:06d}"]), pa.array([part], pa.int32()), pa.array([data], pa.binary())], names=["package", "part", "value"])

        def closing() -> bytes:
            data = zipped.end() + zipped.begin(INDEX_MEMBER) + zipped.add("".join(index).encode()) + zipped.end()
            return data + zipped.directory(comment=b"\n")[:-1]

        for batch in batches:
            for page in batch.to_pylist():
                opening = b""
                if zipped is None:
                    zipped, index, part = StoredArchiveWriter(), [], 0
                    opening = zipped.begin(WARC_MEMBER)
                record = warc_record(page["page_id"], page["url"], page["payload"], page["payload_digest"], page["refers_to"], date)
                place = {"offset": zipped.written - zipped.begun, "length": len(record), "filename": "pages.warc"}
                index.append(f"{quote(page['url'] or '', safe=_URL_SAFE)} {date} {json.dumps(place)}\n")
                yield row(opening + zipped.add(record)[:-1])
                part += 1
                if zipped.written >= package_bytes:
                    yield row(closing())
                    zipped, number = None, number + 1
        if zipped is not None:
            yield row(closing())

    rows = with_revisits(pages).mapInArrow(package, "package string, part int, value binary")
    rows.select("package", "part", F.col("value").cast("string").alias("value")).sortWithinPartitions("package", "part") \
        .drop("part").write.partitionBy("package").text(path)


def read_packages(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All WARC records of the ZIP packages below ``path``, as in ``RECORD_SCHEMA``.

    Spark lists the packages; each task opens its own where they lie and reads the directory, the index and
    the ranges of the records, so packages may be larger than memory.
    """
    columns = [c for c in RECORD_SCHEMA.split(", ") if with_payload or not c.startswith("payload ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in columns]
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns])
        for batch in batches:
            for location in batch.column(0).to_pylist():
                storage, name = FileSystem.from_uri(quote(location.replace("s3a:", "s3:", 1), safe=":/@"))
                found, size = [], 0
                with BufferedReader(storage.open_input_file(name), READ_BYTES) as stream:
                    for data in package_records(StoredArchive(stream)):
                        record = parse_record(data)
                        found.append({n: record[n] for n in names})
                        size += len(data) if with_payload else 256
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(found, schema=schema)
                            found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path").mapInArrow(records, ", ".join(columns))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report each record as the packages hold it."""
    path = run_dir(spark, "web-archives")
    write_packages(read_corpus(spark, base_dir, "pages"), path)
    return read_packages(spark, path, with_payload=False).drop("url")
