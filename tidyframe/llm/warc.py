"""WARC archives: written as whole-file gzip streams, normalised to one gzip member per record.

A whole-file stream can only be read from its start. The normaliser inflates it once, writes every
record as its own member and a sidecar index of their offsets, so any record can be read alone.
Pages whose payload another page already has become revisit records. Every task writes files of
its own name in a shared folder; only files that a finished task has listed are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A new archive is begun after this many payload bytes.
ARCHIVE_BYTES = 256 << 20
LINE = b"\r\n"
ENTRY = "archive string, number long, page string, digest string"
RECORD = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _files(path: str):
    """The file system that holds a path (local, HDFS or an object store) and the path within it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record; control characters in header values are percent-encoded."""
    lines = [b"WARC/1.1"]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        lines.append(f"{name}: {re.sub('[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}".encode("utf-8", "replace"))
    return LINE.join([*lines, b"", block, b"", b""])


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block, or none at the end."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline().rstrip(LINE)) != b"":
        name, _, value = line.decode("utf-8").partition(": ")
        headers[name] = value
    block = stream.read(int(headers.pop("Content-Length")))
    if stream.read(4) != LINE * 2:
        raise ValueError(f"record {headers.get('WARC-Record-ID')} does not end where its length says")
    return headers, block


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) rows as whole-file gzip archives; one row per record lists them."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _files(folder)
        files.create_dir(root)
        name, out, written = "", None, 0
        for batch in batches:
            entries = []
            for page, url, html in zip(batch["page"], batch["url"], batch["html"], strict=True):
                if out is None:
                    name, number, written = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = files.open_output_stream(posixpath.join(root, name), compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                payload = html.encode("utf-8", "replace")
                digest = payload_digest(payload)
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                headers = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<urn:page:{page}>",
                    "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http;msgtype=response",
                }
                out.write(record_bytes(headers, http.encode() + payload))
                entries.append((name, number, page or None, digest))
                number, written = number + 1, written + len(payload)
                if written >= ARCHIVE_BYTES:
                    out.close()
                    sink.close()
                    out = None
            yield pd.DataFrame(entries, columns=["archive", "number", "page", "digest"], dtype=object)
        if out is not None:
            out.close()
            sink.close()

    texts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("page_id", "url", "html")]
    return pages.select(*[text.alias(name) for text, name in zip(texts, ("page", "url", "html"), strict=True)]).mapInPandas(write, ENTRY)


def find_revisits(entries: DataFrame, page_type: str) -> DataFrame:
    """For each archive, its record numbers whose payload a page with a smaller id has, and that page."""
    page = F.col("page").cast(page_type)
    first = entries.groupBy("digest").agg(F.min(page).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = entries.join(first, "digest").where(F.coalesce(page != F.col("first"), F.col("first").isNotNull()))
    listed = again.groupBy("archive").agg(F.collect_list(F.struct("number", F.col("first").cast("string").alias("page"))).alias("revisits"))
    return entries.select("archive").distinct().join(listed, "archive", "left")


def normalise_archives(archives: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and a sidecar index; lists the new names."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _files(folder)
        files.create_dir(root)
        old_files, old_root = _files(source)
        for batch in batches:
            for archive, revisits in zip(batch["archive"], batch["revisits"], strict=True):
                first = {entry["number"]: entry["page"] for entry in json.loads(revisits)}
                name, offset, number = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                with (
                    old_files.open_input_stream(posixpath.join(old_root, archive), compression=None) as raw,
                    gzip.GzipFile(fileobj=raw) as stream,
                    files.open_output_stream(posixpath.join(root, name), compression=None) as out,
                    files.open_output_stream(posixpath.join(root, f"{name}.idx"), compression=None) as index,
                ):
                    while record := read_record(stream):
                        headers, block = record
                        if number in first:
                            headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first[number]}>"}
                            headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                            block = block[: block.index(LINE * 2) + 4]
                        member = gzip.compress(record_bytes(headers, block), mtime=0)
                        out.write(member)
                        index.write(f"{headers['WARC-Record-ID']}\t{offset}\t{len(member)}\n".encode())
                        offset, number = offset + len(member), number + 1
                yield pd.DataFrame({"archive": [name]})

    plain = archives.select("archive", F.coalesce(F.to_json("revisits"), F.lit("[]")).alias("revisits"))
    return plain.mapInPandas(rewrite, "archive string")


def _described(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(LINE * 2)
    page, kind = headers["WARC-Record-ID"][10:-1] or None, headers["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page, size, headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind, headers["WARC-Refers-To"][10:-1]
    return page, len(payload), payload_digest(payload), kind, None


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record, each member read through the sidecar index.

    Sizes and digests are those of the full payload; revisits state their original's.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from io import BytesIO

        files, root = _files(folder)
        for batch in batches:
            for archive in batch["archive"]:
                path = posixpath.join(root, archive)
                with files.open_input_stream(f"{path}.idx", compression=None) as index:
                    places = [line.split(b"\t")[1:] for line in index.read().splitlines()]
                with files.open_input_file(path) as members:
                    for at in range(0, len(places), 1000):
                        rows = []
                        for offset, length in places[at : at + 1000]:
                            member = zlib.decompress(members.read_at(int(length), int(offset)), wbits=31)
                            rows.append(_described(*read_record(BytesIO(member))))
                        yield pd.DataFrame(rows, columns=[part.split()[0] for part in RECORD.split(", ")], dtype=object)

    return archives.mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive (page_id, url, html) rows in a new shared folder and read every record back.

    Null html is an empty payload; of equal payloads, that of the smallest page id is the response
    and the others revisit it (repeated rows of that id are responses too). A null id is never the
    smallest unless all are null.
    """
    spark, page_type = pages.sparkSession, pages.schema["page_id"].dataType.simpleString()
    streams, members = posixpath.join(folder, "streams"), posixpath.join(folder, "members")
    write_streams(pages, streams).write.parquet(posixpath.join(folder, "entries"))
    entries = spark.read.parquet(posixpath.join(folder, "entries"))
    files = max(1, entries.select("archive").distinct().count())
    normalised = normalise_archives(find_revisits(entries, page_type).repartition(files), streams, members)
    normalised.write.parquet(posixpath.join(folder, "archives"))
    archives = spark.read.parquet(posixpath.join(folder, "archives")).repartition(files)
    found = read_archives(archives, members)
    return found.withColumns({name: F.col(name).cast(page_type) for name in ("page_id", "refers_to")})
