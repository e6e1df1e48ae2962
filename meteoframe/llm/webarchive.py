"""Web archives in ZIP packages: written by Spark tasks, read by byte ranges.

A package holds WARC files and a line index of their records.  All members are
stored uncompressed, each record being a gzip member of its own, so a record can
be read from the package with one range read.  The reader never extracts: it
finds the central directory from the end of the file (with ZIP64 fields where
sizes or offsets need them), locates the index members, and hands their lines to
tasks that fetch the records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import map_records, map_stream

#: Payload bytes after which a task starts another package.
PACKAGE_BYTES = 1 << 30
ARCHIVE_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads shorter than this are written again rather than referred to.
LEAST_REVISIT = 0

END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"


def opened(path: str) -> BinaryIO:
    """Random access to ``path``, a local path or the URI of a shared store."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(kind: str, page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member.  A revisit has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """What :func:`warc_record` was given, from a gzip member; the payload of a revisit is None."""
    raw = gzip.decompress(member)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">")) if name in fields else None
    kind = fields["WARC-Type"]
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": kind,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": size,
        "refers_to": number("WARC-Refers-To"),
        "payload": body if kind == "response" else None,
    }


def write_package(records: Iterator[tuple[int, bytes]], path: str) -> None:
    """A package of ``(page_id, record)`` at ``path``; sizes and offsets may exceed 4 GiB."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(posixpath.dirname(name), recursive=True)
    lines, offset = [], 0
    with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as member:
            for page_id, record in records:
                member.write(record)
                lines.append(json.dumps({"page_id": page_id, "offset": offset, "length": len(record)}))
                offset += len(record)
        package.writestr(INDEX_MEMBER, "\n".join(lines))


class Member(NamedTuple):
    """A stored member; ``header`` is the offset of its local header."""

    name: str
    method: int
    size: int
    header: int


def directory(file: BinaryIO) -> list[Member]:
    """The members that the central directory of a ZIP file lists."""
    file.seek(0, io.SEEK_END)
    length = file.tell()
    start = max(0, length - 65_557)  # the end record with the longest comment
    file.seek(start)
    tail = file.read(length - start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    size, offset = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20 : at - 16] == END64_LOCATOR:
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        end = file.read(56)
        if end[:4] != END64:
            raise ValueError("damaged ZIP file: no ZIP64 end of central directory")
        size, offset = struct.unpack_from("<QQ", end, 40)
    file.seek(offset)
    entries, members, at = file.read(size), [], 0
    while entries[at : at + 4] == ENTRY:
        method, packed, unpacked, n_name, n_extra, n_comment = struct.unpack_from("<10xH8xIIHHH", entries, at)
        header = struct.unpack_from("<I", entries, at + 42)[0]
        name = entries[at + 46 : at + 46 + n_name].decode()
        extra, k = entries[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, k)
            if tag == 1:  # 8-byte values for the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                unpacked, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (unpacked, packed, header))
            k += 4 + n
        members.append(Member(name, method, packed, header))
        at += 46 + n_name + n_extra + n_comment
    return members


def content_start(file: BinaryIO, member: Member) -> int:
    """Offset of a stored member's first byte."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; its records have no byte ranges")
    file.seek(member.header)
    local = file.read(30)
    if local[:4] != LOCAL:
        raise ValueError(f"damaged ZIP file: no header of {member.name}")
    return member.header + 30 + sum(struct.unpack_from("<HH", local, 26))


def with_record_types(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of every page.

    Of pages with equal payloads the one with the largest id is the response;
    ``refers_to`` names it for the others.  Only payloads that occur more than
    once are on the joined side, one row each, so Spark can split a payload that a
    large part of the pages share.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    slim = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (
        slim.where(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    refers = F.when(F.col("newest") != F.col("page_id"), F.col("newest"))
    return slim.join(repeated, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages in ``folder``; returns their paths.

    A package gets a new name on every attempt, and only the paths that
    successful tasks return count, so a task that runs again does no harm.
    The paths are stored before they are returned.
    """

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        def records(first: tuple) -> Iterator[tuple[int, bytes]]:
            size = 0
            for page_id, url, payload, refers_to in chain([first], rows):
                kind = "response" if refers_to is None else "revisit"
                yield page_id, warc_record(kind, page_id, url, payload, payload_digest(payload), refers_to)
                size += len(payload)
                if size >= PACKAGE_BYTES:
                    return

        for first in rows:
            path = posixpath.join(folder, f"{uuid.uuid4().hex}.wacz")
            write_package(records(first), path)
            yield (path,)

    return storage.stored(map_stream(with_record_types(pages), write, "path string"), "packages")


def read_index(packages: DataFrame) -> DataFrame:
    """``path``, ``start`` and ``length`` of every record that the packages' indexes list."""

    def lines(path: str) -> Iterator[tuple]:
        with opened(path) as file:
            members = {member.name: member for member in directory(file)}
            first, index = content_start(file, members[ARCHIVE_MEMBER]), members[INDEX_MEMBER]
            file.seek(content_start(file, index))
            for line in file.read(index.size).decode().splitlines():
                entry = json.loads(line)
                yield path, first + entry["offset"], entry["length"]

    return map_records(packages.select("path"), lines, "path string, start long, length long")


def read_records(index: DataFrame) -> DataFrame:
    """The WARC records at the byte ranges of ``index`` (``path``, ``start``, ``length``)."""
    names = ("page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload")

    def read(ranges: Iterator[tuple]) -> Iterator[tuple]:
        path, file = None, None
        for wanted, start, length in ranges:
            if wanted != path:
                if file:
                    file.close()
                path, file = wanted, opened(wanted)
            file.seek(start)
            record = parse_record(file.read(length))
            yield tuple(record[name] for name in names)
        if file:
            file.close()

    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    return map_stream(index, read, schema)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and read their records back."""
    folder = storage.shared_folder(spark, "archives")
    packages = write_archives(storage.read(spark, source_dir, "pages"), folder)
    return read_records(read_index(packages)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
