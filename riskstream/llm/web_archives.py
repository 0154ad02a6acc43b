"""Web archives (WARC files) that are read record by record.

Many crawlers compress a whole archive as one gzip stream, which can only be
read from its start. The normaliser inflates such a stream once, writes each
record as a gzip member of its own, and puts an index of their places beside
the file. Any record can then be read alone.

Pages with equal payloads are stored once: one of them is a full ``response``,
the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.skew import hot_keys, salted_join
from riskstream.llm.storage import read_corpus, spread_files, stored
from riskstream.session import new_run_dir

#: Bytes of records from which on a task begins another archive.
ARCHIVE_BYTES = 256 << 20
#: Pages of one payload from which on a join spreads them over several tasks.
COPIES_PER_TASK = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The pages have no fetch time, but every record needs a date.
NO_DATE = "1970-01-01T00:00:00Z"
PAGE_URN = "urn:x-page:"
END = b"\r\n\r\n"

INDEX = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                   ("offset", pa.int64()), ("length", pa.int64())])


class Record(NamedTuple):
    """One archive record: its head as written, its fields by lower-case name, and its block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """What follows the HTTP head of the block."""
        return self.block.partition(END)[2]


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + END


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None = None) -> bytes:
    """A page as a record; with ``refers_to``, as a revisit of that page without the payload."""
    revisit = refers_to is not None
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                      "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": NO_DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    else:
        block += payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _head("WARC/1.1", fields) + block + END


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated archive, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = {}
        for name, _, value in (entry.decode().partition(":") for entry in lines[1:]):
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield Record(b"".join(lines) + b"\r\n", fields, block)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write pages to archives of one gzip stream each, named by this attempt alone."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    out, written = None, 0
    for batch in batches:
        for page in batch.to_pylist():
            if out is None:
                name, written = f"{uuid4().hex}.warc.gz", 0
                raw = store.open_output_stream(f"{root}/{name}", compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
            digest = b32encode(page["digest"]).decode()
            written += out.write(page_record(page["page_id"], page["url"], page["payload"], digest,
                                             page["refers_to"]))
            if written >= ARCHIVE_BYTES:
                out.close(), raw.close()
                out = None
                yield pa.record_batch([[f"{folder}/{name}"]], ["path"])
    if out is not None:
        out.close(), raw.close()
        yield pa.record_batch([[f"{folder}/{name}"]], ["path"])


def _normalise(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Rewrite archives with a gzip member per record, and an index beside each."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        source, own = fs.FileSystem.from_uri(path)
        name, index, offset = f"{uuid4().hex}.warc.gz", [], 0
        with source.open_input_stream(own, compression=None) as raw, \
                gzip.GzipFile(fileobj=raw) as stream, \
                store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for record in read_records(stream):
                member = gzip.compress(record.head + record.block + END, 6, mtime=0)
                out.write(member)
                index.append({"record_id": record.fields.get("warc-record-id"),
                              "record_type": record.fields.get("warc-type"),
                              "offset": offset, "length": len(member)})
                offset += len(member)
        with store.open_output_stream(f"{root}/{name}.index.parquet") as out:
            pq.write_table(pa.Table.from_pylist(index, INDEX), out)
        yield pa.record_batch([[f"{folder}/{name}"]], ["path"])


class IndexedArchive:
    """Random access to the records of a normalised archive."""

    def __init__(self, path: str):
        store, own = fs.FileSystem.from_uri(path)
        with store.open_input_file(f"{own}.index.parquet") as index:
            self.index = pq.read_table(index)
        self.file = store.open_input_file(own)

    def close(self) -> None:
        self.file.close()

    def record(self, number: int) -> Record:
        """The record in row ``number`` of the index; no other one is read."""
        offset, length = (self.index[name][number].as_py() for name in ("offset", "length"))
        return self._inflate(offset, length)

    def _inflate(self, offset: int, length: int) -> Record:
        self.file.seek(offset)
        with gzip.GzipFile(fileobj=pa.BufferReader(self.file.read(length))) as member:
            return next(read_records(member))

    def __iter__(self) -> Iterator[Record]:
        places = (self.index[name].to_pylist() for name in ("offset", "length"))
        return (self._inflate(*place) for place in zip(*places))


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``digest``, and the page it repeats, if any.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is repeated by the others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("digest"))
    copies = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1"), "equal-payloads")
    hot = hot_keys(copies, ["digest"], "copies", COPIES_PER_TASK)
    joined = salted_join(rows, copies, ["digest"], hot, [F.col("page_id"), F.col("url")], "left")
    # A page without an id can't be told from others, so it keeps its payload.
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(F.col("page_id") != F.col("kept_id"), F.col("kept_id"))
                         .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives below ``folder``, each one gzip stream; returns their ``path``.

    Every row gives a record, also if its id, url or html is null or repeated;
    a null html is an empty payload. Other columns are ignored.
    """
    rows = with_references(pages, least_bytes)
    return stored(rows.mapInArrow(partial(_write, folder=folder), "path string"), "archive-list")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives in column ``path`` so that each record can be read alone.

    Takes archives of one gzip stream as well as of several members. Returns
    the ``path`` of each new archive; its index has the same name with
    ``.index.parquet`` added.
    """
    return stored(spread_files(archives).mapInArrow(partial(_normalise, folder=folder),
                                                    "path string"), "archive-list")


def _page_of(urn: str | None) -> int | None:
    found = re.fullmatch(f"<{PAGE_URN}(-?[0-9]+)>", urn or "")
    return int(found[1]) if found else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        rows = []
        with closing(IndexedArchive(path)) as archive:
            for record in archive:
                fields = record.fields
                if fields["warc-type"] == "response":
                    size, digest = len(record.payload), b32encode(sha1(record.payload).digest()).decode()
                else:
                    size = int(re.search(rb"\r\ncontent-length: *([0-9]+)", record.block, re.I)[1])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append((_page_of(fields["warc-record-id"]), size, digest,
                             fields["warc-type"], _page_of(fields.get("warc-refers-to"))))
        columns = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), columns)],
                              ["page_id", "payload_bytes", "payload_digest", "record_type",
                               "refers_to"])


def read_pages(archives: DataFrame) -> DataFrame:
    """Each page record of normalised archives, with size and digest of its whole payload."""
    return spread_files(archives).mapInArrow(
        _read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table to web archives, normalise them and read them back."""
    folder = new_run_dir(spark, "web-archives")
    written = write_archives(read_corpus(spark, data_dir, "pages"), f"{folder}/streams")
    return read_pages(normalise_archives(written, f"{folder}/records"))
