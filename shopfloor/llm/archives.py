"""Web archives: writing, normalising and reading WARC files.

Some tools compress a whole WARC file as one gzip stream, in which no record can
be reached without inflating all before it. The normaliser inflates such a
stream once, writes every record as a gzip member of its own and returns an
index of their offsets, which is stored beside the archive.

Archives are read and written in place on the shared store by the tasks, in
streams; a task writes under a name of its own and renames the file when it is
complete, so a repeated task replaces it as a whole.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialise, run_dir

# Shorter payloads are stored as often as they occur.
MIN_REVISIT = 1000
LEVEL = 5
CHUNK = 1 << 20
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
INDEX = "archive string, offset long, length long, record_id string"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location such as ``file:///a/b`` or ``s3://bucket/a``."""
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")


class Replaced:
    """A file that appears under its name once it is complete."""

    def __init__(self, path: str):
        self.files, self.path = store(path)
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.draft = f"{self.path}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.stream = self.files.open_output_stream(self.draft, compression=None)
        return self.stream

    def __exit__(self, kind, value, trace):
        self.stream.close()
        if kind is None:
            self.files.move(self.draft, self.path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record: a response, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def headers_of(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}


def records_in(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record in an inflated stream."""
    held = bytearray()
    size = None
    for chunk in chunks:
        held += chunk
        while True:
            if size is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                headers = headers_of(bytes(held[:end]))
                size = end + 8 + int(headers["content-length"])
            if len(held) < size:
                break
            yield headers, bytes(held[:size])
            del held[:size]
            size = None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflated(stream) -> Iterator[bytes]:
    """The contents of a gzip file of one or more members, in chunks."""
    member = zlib.decompressobj(31)
    while raw := stream.read(CHUNK):
        while raw:
            out = member.decompress(raw, CHUNK)
            if out:
                yield out
            if member.eof:
                raw, member = member.unused_data, zlib.decompressobj(31)
            else:
                raw = member.unconsumed_tail
    while out := member.decompress(member.unconsumed_tail, CHUNK):
        yield out


def write_archives(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files of one gzip stream per task; returns their paths.

    A null ``html`` is an empty payload. Of payloads of ``min_revisit`` bytes or
    more that are equal, the one with the largest page id is stored and the
    others refer to it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = materialise(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "archives")
    shared = digests.filter(F.col("size") >= min_revisit).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialise(shared.select("digest", "stored"), "archives")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")).join(shared, "digest", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("page_id").eqNullSafe(F.col("stored")), None).otherwise(F.col("stored")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, packer, n = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", zlib.compressobj(LEVEL, zlib.DEFLATED, 31), 0
        with Replaced(path) as out:
            for batch in batches:
                for page_id, url, body, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    out.write(packer.compress(record(whole(page_id), url, body, digest, whole(refers_to))))
                    n += 1
            out.write(packer.flush())
        yield pd.DataFrame({"archive": [path] if n else []}, dtype=object)

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return materialise(rows.select(ids[0], "url", "payload", "digest", ids[1]).mapInPandas(write, "archive string"), "archives")


def whole(number: str | None) -> int | None:
    return None if number is None or number != number else int(number)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``archive``: path) with every record as a gzip member of its own.

    Returns the index: the new archive, and offset, length and id of every
    record. The same index lies beside each archive as ``.index.jsonl``.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            target, offset, index = f"{folder}/{path.rpartition('/')[2]}", 0, []
            files, name = store(path)
            with files.open_input_stream(name, compression=None) as stream, Replaced(target) as out:
                for headers, raw in records_in(inflated(stream)):
                    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    member = packer.compress(raw) + packer.flush()
                    out.write(member)
                    index.append((target, offset, len(member), headers["warc-record-id"]))
                    offset += len(member)
            with Replaced(f"{target}.index.jsonl") as out:
                for _, at, length, name in index:
                    out.write((json.dumps({"offset": at, "length": length, "record_id": name}) + "\n").encode())
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "record_id"])

    return materialise(one_per_task(archives, "archive").mapInPandas(rewrite, INDEX), "archives")


def one_per_task(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread a short list of files, or parts of files, evenly over as many tasks, up to 10,000."""
    return rows.repartitionByRange(max(1, min(rows.count(), 10_000)), *keys)


def read_archives(index: DataFrame) -> DataFrame:
    """Read records by their place in the index: page id, payload size and digest, record type and what it refers to.

    Runs of neighbouring records are read together. The digest of a response is
    computed from its payload; that of a revisit is the one it states.
    """
    spans = index.withColumn("span", F.floor(F.col("offset") / (64 * CHUNK))).groupBy("archive", "span").agg(
        F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("end"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start, end in (x for batch in batches for x in zip(batch["archive"], batch["start"], batch["end"])):
            files, name = store(path)
            rows = []
            with files.open_input_file(name) as source:
                source.seek(start)
                for headers, raw in records_in(inflated(Part(source, end - start))):
                    block = raw[raw.index(b"\r\n\r\n") + 4 : -4]
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
                    size = int(headers_of(http)["content-length"]) if revisit else len(payload)
                    rows.append((number_in(headers["warc-record-id"]), size, digest, headers["warc-type"], number_in(headers.get("warc-refers-to"))))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return one_per_task(materialise(spans.select("archive", "start", "end"), "archives"), "archive", "start").mapInPandas(read, RECORDS)


def number_in(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


class Part:
    """The next ``size`` bytes of an open file."""

    def __init__(self, source, size: int):
        self.source, self.left = source, size

    def read(self, most: int) -> bytes:
        raw = self.source.read(min(most, self.left))
        self.left -= len(raw)
        return raw


def archive_pages(pages: DataFrame, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Archive ``pages`` (page_id, url, html), normalise the files and read them back: one row per page.

    The archives stay in the shared folder. Rows that repeat are archived as
    often as they occur; a null page id counts as the smallest one. An empty table gives an empty result.
    """
    folder = run_dir(pages.sparkSession, "archives")
    whole_files = write_archives(pages, f"{folder}/streams", min_revisit)
    return read_archives(normalise_archives(whole_files, f"{folder}/records"))
