"""Convert legacy ARC web archives to WARC files, and read WARC files.

An ARC file starts with a record that names its version and the fields of the
header line that stands before each record; the last field is the record's
length.  The converter follows these declarations and makes up what WARC needs
besides: record ids, ISO timestamps, record types and digests.  Payloads that
recur are stored once and pointed to by revisit records.

Archives are rows (path, content), as Spark's ``binaryFile`` source reads them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.storage import checkpointed

LEAST_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
END_OF_RECORD = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes, unpacked on the way if they are gzip members."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


@dataclass
class Capture:
    """One record of an ARC file; ``number`` counts the file's records from 0."""

    number: int
    uri: str
    date: str
    mime: str
    block: bytes

    @property
    def is_http(self) -> bool:
        return self.block.startswith(b"HTTP/")

    @property
    def head_bytes(self) -> int:
        """Length of the HTTP header in front of the payload."""
        end = self.block.find(b"\r\n\r\n") if self.is_http else -1
        return end + 4 if end >= 0 else 0

    @property
    def digest(self) -> str:
        return hashlib.sha1(memoryview(self.block)[self.head_bytes:]).hexdigest()


def read_arc(content: bytes) -> Iterator[Capture]:
    """All records of an ARC file of version 1 or 2 but its first, which describes the file."""
    stream = opened(content)
    fields, number = None, 0
    while line := stream.readline():
        if not line.strip():
            continue
        length = int(line.rsplit(b" ", 1)[1])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"an ARC record declares {length} bytes, but {len(block)} are left")
        if fields is None:
            fields = block.splitlines()[1].decode().split(" ")
            continue
        # Only the first field, the address, may hold spaces.
        values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        yield Capture(number, values["URL"], values["Archive-date"], values["Content-type"], block)
        number += 1


def iso_date(arc_date: str) -> str:
    """2001-02-03T04:05:06Z from 20010203040506; missing digits count as the earliest date."""
    d = arc_date + "00010101000000"[len(arc_date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(path: str, number: int) -> str:
    """The same id whenever the same archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}>"


def warc_record(path: str, capture: Capture, original: dict | None) -> bytes:
    """A WARC record without its end; with ``original`` (uri, date, path, number), a revisit without payload."""
    head = capture.head_bytes
    kind = "revisit" if original else "response" if capture.is_http else "resource"
    block = capture.block[:head] if original else capture.block
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(path, capture.number)}",
        f"WARC-Date: {iso_date(capture.date)}", f"WARC-Target-URI: {capture.uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
        f"WARC-Payload-Length: {len(capture.block) - head}"]
    if original:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_id(original['path'], original['number'])}",
                  f"WARC-Refers-To-Target-URI: {original['uri']}", f"WARC-Refers-To-Date: {iso_date(original['date'])}"]
    lines += [f"Content-Type: {'application/http; msgtype=response' if capture.is_http else capture.mime}",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def _index(batches):
    for batch in batches:
        rows = [(path, c.number, c.uri, c.date, c.digest, len(c.block) - c.head_bytes)
                for path, content in zip(batch.column("path").to_pylist(), batch.column("content"))
                for c in read_arc(content.as_py())]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                                         ["path", "number", "uri", "date", "digest", "payload_bytes"])


def _convert(batches):
    for batch in batches:
        for path, content, revisits in zip(batch.column("path").to_pylist(), batch.column("content"),
                                           batch.column("revisits").to_pylist()):
            originals = {r["number"]: r["original"] for r in revisits or ()}
            records, size = [], 0
            for capture in read_arc(content.as_py()):
                records.append(warc_record(path, capture, originals.get(capture.number)))
                size += len(records[-1])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def arc_to_warc(archives: DataFrame, folder: str, preferred: Column | None = None,
                least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write the records of ARC ``archives`` (path, content) as gzipped WARC files to the new folder ``folder``.

    Of records with equal payloads of ``least_bytes`` or more, the one where
    ``preferred`` is largest keeps the payload (a column over path, number, uri,
    date; the default is the latest), and the others become revisits of it.
    ``archives`` is read twice and must give the same rows each time; each path
    occurs once.  Archives without records add nothing.
    """
    index = checkpointed(archives.select("path", "content").mapInArrow(
        _index, "path string, number long, uri string, date string, digest string, payload_bytes long"))
    index = index.withColumn("preferred", F.col("date") if preferred is None else preferred)
    large = index.filter(F.col("payload_bytes") >= least_bytes)
    originals = (large.groupBy("digest")
                 .agg(F.count("*").alias("n"), F.max(F.struct("preferred", "uri", "date", "path", "number")).alias("original"))
                 .filter("n > 1").select("digest", "original"))
    revisits = (large.select("digest", "path", "number").join(originals, "digest")
                .filter("path != original.path or number != original.number")
                .groupBy("path").agg(F.collect_list(F.struct("number", "original")).alias("revisits")))
    records = archives.select("path", "content").join(revisits, "path", "left").mapInArrow(_convert, "record binary")
    # The text writer puts bytes down as they are; its line end is the end of a record.
    (records.select(F.col("record").cast("string")).write.option("lineSep", END_OF_RECORD)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a WARC file."""
    stream = opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        stream.read(len(END_OF_RECORD))
        yield fields, block


def _read(batches):
    for batch in batches:
        rows = []
        for content in batch.column("content"):
            for fields, block in warc_records(content.as_py()):
                kind = fields["warc-type"]
                if kind == "revisit":
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    size = int(fields["warc-payload-length"])
                else:
                    read = Capture(0, "", "", "", block)
                    digest, size = read.digest, len(block) - read.head_bytes
                rows.append((kind, fields.get("warc-target-uri"), fields.get("warc-date"), digest, size,
                             fields.get("warc-refers-to-target-uri")))
        types = [pa.string()] * 4 + [pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
            ["record_type", "uri", "date", "payload_digest", "payload_bytes", "refers_to_uri"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files that ``arc_to_warc`` wrote to a folder.

    Digests (hex SHA-1) and lengths are those of the stored payloads; a
    revisit's are those it declares.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        _read, "record_type string, uri string, date string, payload_digest string, payload_bytes long, refers_to_uri string")
