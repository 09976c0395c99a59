"""WARC archives as a Spark data source, and archives of crawled pages.

``spark.read.format("warc")`` plans tasks over groups of files. Filters on the
record type and other header fields are pushed into the scan: the headers of
a record are parsed first, and the payload is decoded only if the record is
wanted and payloads are asked for (option ``payload``, on by default).

``df.write.format("warc")`` writes one archive per task, each record a gzip
member of its own. The member's header states its length, so a reader can
jump over what it doesn't want without decompressing it. Archives of other tools,
plain or gzipped, are read from start to end. ``payload_bytes`` is what a record
holds; for a revisit it is the size that its HTTP headers state, or null. Archives become
visible when the whole job commits; what failed or repeated tasks wrote is
removed.
"""

from __future__ import annotations

import base64
import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from larder.sources.workspace import RunTables

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "payload_digest string, payload_bytes bigint, refers_to string, payload binary"
)
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARTITION_BYTES = 128 << 20
_LENGTH_FIELD = b"sl"  # gzip extra field: compressed and full length of the member


def arrow_uri(path: str) -> str:
    """The path with its file system named as Arrow names it; Spark says ``s3a`` for S3."""
    scheme, mark, rest = path.partition("://")
    return "s3" + mark + rest if scheme in ("s3a", "s3n") else path


def _head(stream) -> dict[str, str]:
    """Header lines up to the blank line, by lower-case name."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
    return fields


def _member(record: bytes) -> bytes:
    """The record as a gzip member that states its own length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 12 + 12 + len(body) + 8
    extra = _LENGTH_FIELD + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _streams(file) -> Iterator[io.BufferedIOBase]:
    """The parts of an archive that can be read one by one: its members, or all of it."""
    while head := file.read(24):
        file.seek(-len(head), 1)
        if head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == _LENGTH_FIELD:
            yield gzip.GzipFile(fileobj=io.BytesIO(file.read(struct.unpack("<I", head[16:20])[0])))
        elif head[:2] == b"\x1f\x8b":
            yield io.BufferedReader(gzip.GzipFile(fileobj=file))
            return
        else:
            yield io.BufferedReader(file)
            return


def _records(stream, wanted, with_payload: bool) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.strip():
            continue
        head = _head(stream)
        length = int(head.get("content-length", 0))
        values = {name: head.get(header.lower()) for name, header in _HEADERS.items()}
        for name in ("record_id", "refers_to"):
            if values[name]:
                values[name] = values[name].strip("<>")
        if values["payload_digest"]:
            values["payload_digest"] = values["payload_digest"].removeprefix("sha1:")
        if not wanted(values):
            stream.seek(length, 1)
            continue
        payload_bytes, left = length, length
        if head.get("content-type", "").lower().startswith("application/http"):
            start = stream.tell()
            stream.readline()
            stated = _head(stream).get("content-length", "")
            payload_bytes = left = length - (stream.tell() - start)
            if values["record_type"] == "revisit":  # only the headers tell the size of what it repeats
                payload_bytes = int(stated) if stated.isdecimal() else None
        payload = None
        if with_payload and values["record_type"] != "revisit":
            payload = stream.read(left)
        else:
            stream.seek(left, 1)
        yield (
            *(values[n] for n in ("record_id", "record_type", "target_uri", "date", "payload_digest")),
            payload_bytes,
            values["refers_to"],
            payload,
        )


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._payload = options.get("payload", "true").lower() == "true"
        self._filters: list = []

    def pushFilters(self, filters):
        for own in filters:
            column = own.attribute if hasattr(own, "attribute") else ()
            if isinstance(own, (EqualTo, In, IsNotNull, StringStartsWith)) and column[0] in _HEADERS:
                self._filters.append(own)
            else:
                yield own

    def _wanted(self, values: dict[str, str | None]) -> bool:
        for own in self._filters:
            value = values[own.attribute[0]]
            if value is None:
                return False
            if isinstance(own, EqualTo) and value != own.value:
                return False
            if isinstance(own, In) and value not in own.value:
                return False
            if isinstance(own, StringStartsWith) and not value.startswith(own.value):
                return False
        return True

    def partitions(self):
        store, path = fs.FileSystem.from_uri(arrow_uri(self._path))
        files = store.get_file_info(fs.FileSelector(path, recursive=True))
        groups, size = [[]], 0
        for file in sorted(files, key=lambda f: f.path):
            if file.type != fs.FileType.File or file.base_name[0] in "._":
                continue
            if groups[-1] and size + file.size > _PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [_Files(paths) for paths in groups]

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(arrow_uri(self._path))
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for stream in _streams(file):
                    yield from _records(stream, self._wanted, self._payload)


class _Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


class WarcWriter(DataSourceWriter):
    """Writes under hidden names; committing the job renames the archives."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._job = uuid.uuid4().hex

    def write(self, iterator):
        store, path = fs.FileSystem.from_uri(arrow_uri(self._path))
        store.create_dir(path)
        name = f"{self._job}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/.{name}", compression=None) as out:
            for row in iterator:
                out.write(_member(_record(row.asDict())))
        return _Written(name)

    def _finish(self, messages, keep: bool) -> None:
        store, path = fs.FileSystem.from_uri(arrow_uri(self._path))
        if keep:
            for message in messages:
                store.move(f"{path}/.{message.name}", f"{path}/{message.name}")
        for file in store.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            if file.base_name.startswith(f".{self._job}-"):
                store.delete_file(file.path)

    def commit(self, messages):
        self._finish(messages, keep=True)

    def abort(self, messages):
        self._finish(messages, keep=False)


def _record(row: dict) -> bytes:
    payload = bytes(row["payload"] or b"")
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode()
    lines = ["WARC/1.1"]
    for name, header in _HEADERS.items():
        value = row[name]
        if value is None:
            continue
        if name in ("record_id", "refers_to"):
            value = f"<{value}>"
        elif name == "payload_digest":
            value = f"sha1:{value}"
        lines.append(f"{header}: " + " ".join(value.split()))
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


class WarcDataSource(DataSource):
    """The ``warc`` format; options: ``path`` and, for reading, ``payload``."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session.

    Spark hands filters to data sources written in Python only when
    ``spark.sql.python.filterPushdown.enabled`` is on, so this turns it on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as rows of the ``warc`` format.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest ``page_id`` is the response that the others, as revisits
    without a payload, refer to; all other pages are responses. A null html is
    an empty payload. Rows that repeat the largest id are all responses.
    """
    tables = RunTables(pages.sparkSession, "page-payloads")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", body.alias("body")).withColumns(
        {"sha1": F.sha1("body"), "payload_bytes": F.octet_length("body").cast("bigint"), "check": F.xxhash64("body")}
    )
    key = ["sha1", "payload_bytes", "check"]
    repeated = tables.save(
        hashed.filter(F.col("payload_bytes") >= revisit_bytes)
        .groupBy(*key)
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    revisit = F.coalesce(F.col("page_id") != F.col("response"), F.lit(False))

    def name(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    return hashed.join(repeated, key, "left").select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        base32(F.col("sha1")).alias("payload_digest"),
        "payload_bytes",
        F.when(revisit, name("response")).alias("refers_to"),
        F.when(~revisit, F.col("body")).alias("payload"),
    )


def base32(digits: Column) -> Column:
    """Upper-case base32 of a SHA-1 digest given in hexadecimal."""

    @F.pandas_udf("string")
    def convert(values):
        return values.map(lambda v: base64.b32encode(bytes.fromhex(v)).decode())

    return convert(digits)


def archive_pages(pages: DataFrame, path: str, revisit_bytes: int = 0) -> DataFrame:
    """Write pages as WARC archives under ``path`` and return what they hold, without payloads.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``, read back
    from the archives; see :func:`page_records` for what becomes of equal pages.
    An empty table gives an empty result.
    """
    spark = pages.sparkSession
    register(spark)
    page_records(pages, revisit_bytes).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").option("payload", "false").load(path)
    records = records.filter(F.col("record_type").isin("response", "revisit"))

    def page(column: str) -> Column:
        return F.substr(F.col(column), F.lit(len("urn:page:") + 1)).cast(pages.schema["page_id"].dataType)

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
