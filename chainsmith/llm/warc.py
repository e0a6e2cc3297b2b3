"""WARC archives as a Spark data source: ``format("warc")`` writes and reads them.

Each record is a gzip member of its own, so archives can be joined and read from
any record on.  The reader goes through a file once, decompresses it piece by
piece, frames each record by its content length and checks the payload's digest.
Files are opened through Arrow's file systems, so a path may name a local folder
or a store such as HDFS or S3.

Tasks write to a folder of their own attempt; only the files of tasks that
succeeded move to the archive's folder, so a lost executor leaves no half record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from chainsmith.llm.tables import read_table, settle
from chainsmith.session import shared_dir

# Rows to write; the payload of a revisit is not stored and may be null.
WRITE_SCHEMA = "record_id string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, digest_ok boolean, payload binary"
)
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
COMPRESSION = 3
# Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def warc_record(row: dict) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` is set."""
    payload = b"" if row["refers_to"] else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if row['refers_to'] else 'response'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if row["target_uri"]:
        lines.append("WARC-Target-URI: " + "".join(row["target_uri"].splitlines()))
    if row["refers_to"]:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{row['refers_to']}>")
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    head = ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "surrogatepass")
    return b"".join((packer.compress(head), packer.compress(http), packer.compress(payload), packer.compress(b"\r\n\r\n"), packer.flush()))


class _Member:
    """The decompressed bytes of one gzip member, read on demand."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.rest = stream, rest
        self.unpacker = zlib.decompressobj(wbits=31)
        self.ready = bytearray()

    def more(self) -> bool:
        """Decompress some more; false at the member's end."""
        if self.unpacker.eof:
            return False
        packed = self.unpacker.unconsumed_tail or self.rest or self.stream.read(READ_BYTES)
        if packed is self.rest:
            self.rest = b""
        if not packed:
            raise ValueError("the archive ends inside a record")
        self.ready += self.unpacker.decompress(packed, READ_BYTES)
        return True

    def line_block(self) -> bytes:
        """Bytes up to the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record has no end of its header")
        block = bytes(self.ready[:end])
        del self.ready[: end + 4]
        return block

    def content(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its content length")
            part = bytes(self.ready[:size])
            del self.ready[: len(part)]
            size -= len(part)
            yield part

    def finish(self) -> bytes:
        """Read to the member's end; returns the packed bytes that follow it."""
        while self.more():
            self.ready.clear()
        return self.unpacker.unused_data + self.rest


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream, with_payload: bool = True) -> Iterator[dict]:
    """The records of an open archive in order; payloads are only kept if asked for."""
    rest = stream.read(READ_BYTES)
    while rest:
        member = _Member(stream, rest)
        head = _fields(member.line_block())
        size = int(head["content-length"])
        digest, parts, http = hashlib.sha1(), [], {}
        if head.get("content-type", "").startswith("application/http"):
            before = member.line_block()
            http = _fields(before)
            size -= len(before) + 4
        length = size
        for part in member.content(size):
            digest.update(part)
            if with_payload:
                parts.append(part)
        rest = member.finish() or stream.read(READ_BYTES)
        revisit = head.get("warc-type") == "revisit"
        said = head.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = base64.b32decode(said).hex() if said else None
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_bytes": int(http.get("content-length", length)) if revisit else length,
            "payload_digest": stated if revisit else digest.hexdigest(),
            "digest_ok": None if revisit or stated is None else stated == digest.hexdigest(),
            "payload": b"".join(parts) if with_payload and not revisit else None,
        }


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


@dataclass
class _Archive(InputPartition):
    file: str

    def __init__(self, file: str):
        super().__init__(file)
        self.file = file


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path, self.attempts = path, f"_attempts-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _open_folder(self.path)
        store.create_dir(f"{folder}/{self.attempts}")
        files, out, size = [], None, 0
        for batch in iterator:
            for k in range(len(batch)):
                if out is None or size >= FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{self.attempts}/{files[-1]}", compression=None), 0
                record = warc_record({name: batch.column(c)[k].as_py() for c, name in enumerate(batch.schema.names)})
                out.write(record)
                size += len(record)
        if out:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = _open_folder(self.path)
        for message in messages:
            for file in message.files if message else []:
                store.move(f"{folder}/{self.attempts}/{file}", f"{folder}/{file}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        store, folder = _open_folder(self.path)
        if store.get_file_info(f"{folder}/{self.attempts}").type == fs.FileType.Directory:
            store.delete_dir(f"{folder}/{self.attempts}")


class _Reader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool, schema: pa.Schema):
        self.path, self.with_payload, self.schema = path, with_payload, schema

    def partitions(self) -> list[_Archive]:
        store, folder = _open_folder(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [_Archive(f.path) for f in found if f.is_file and f.base_name.endswith(".warc.gz")]

    def read(self, partition: _Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # the folder has no archives
            return
        store, _ = _open_folder(self.path)
        rows, size = [], 0
        with store.open_input_stream(partition.file, compression=None) as stream:
            for record in read_records(stream, self.with_payload):
                rows.append(record)
                size += len(record["payload"] or b"") + 1000
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


class WarcSource(DataSource):
    """Options: ``path``, and for reading ``payload`` (``false`` checks payloads but leaves them out)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only added to; choose an empty folder to start anew")
        return _Writer(self.options["path"])

    def reader(self, schema: StructType) -> _Reader:
        kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
        arrow = pa.schema([(f.name, kinds.get(f.dataType.simpleString(), pa.string())) for f in schema])
        return _Reader(self.options["path"], self.options.get("payload", "true") == "true", arrow)


def archive_rows(pages: DataFrame) -> DataFrame:
    """Rows for the ``warc`` writer from ``page_id``, ``url`` and ``html`` (null html: empty payload).

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest page_id holds the payload
    and the others refer to it.  Repeated rows of that page each hold it.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("target_uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha1("payload")})
    # Narrow rows, combined before they are shuffled; only payloads that occur again are joined.
    repeated = settle(
        rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(F.col("holder") != F.col("page_id"), F.concat(F.lit("urn:page:"), "holder"))
    return rows.join(repeated, "payload_digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        "target_uri", refers.alias("refers_to"), "payload_bytes", "payload_digest", F.when(refers.isNull(), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records as read back from them."""
    spark.dataSource.register(WarcSource)
    path = f"{shared_dir(spark)}/training-data/archive-{uuid.uuid4().hex}"
    archive_rows(read_table(spark, root, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").option("payload", "false").load(path)

    def page(record: str):
        return F.regexp_extract(record, "^urn:page:(.*)$", 1).try_cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "digest_ok")
