"""WARC archives of web pages: a deterministic sharded writer, and a reader.

Records are sorted by id into ranges, and every range is written to files of its own, which roll at a compressed size. The
same rows give the same names and bytes, whichever task writes them and however often it is tried. A task writes under
temporary names and reports its files. The list of these reports is the manifest: only once it is complete do the files
get their final names, so lost or repeated tasks leave nothing behind that a reader would take for an archive.

Payloads that occur more than once are stored once, as the response of the smallest id; the others become revisit records,
which hold the headers of the response and the id of the record that has the payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import slices, text_or_empty
from feedframe.operators.ordered import default_buckets, sample_split_points, with_range_bucket
from feedframe.session import read_table, work_dir

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads held by at least this share of all rows are looked up apart; there are at most as many as shares.
COMMON_SHARE = 1000
READ_BYTES = 4 << 20


def with_first_holders(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, if that is another id and the payload is long enough.

    Payloads common enough to overload a task are few, so their rows are sent to all tasks; all other rows meet by digest.
    """
    long_enough = pages.where(F.col("size") >= least_bytes)
    holders = long_enough.groupBy("digest").agg(F.min("id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    many = F.greatest(F.lit(COMMON_SHARE), F.lit(pages.count() / COMMON_SHARE))
    common = holders.where(F.col("copies") >= many).select("digest", F.col("holder").alias("common_holder"))
    found = pages.join(F.broadcast(common), "digest", "left")
    # A row whose holder is known has a key of its own, so that it meets no other row.
    key = F.when(F.col("common_holder").isNull(), F.col("digest")).otherwise(F.col("id").cast("string"))
    rest = holders.where(F.col("copies") < many).select(F.col("digest").alias("key"), "holder")
    found = found.withColumn("key", key).join(rest, "key", "left")
    holder = F.when(F.col("size") >= least_bytes, F.coalesce("common_holder", "holder"))
    return found.withColumn("refers_to", F.when(holder < F.col("id"), holder)).drop("key", "holder", "common_holder")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with headers made anew from its content."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    # Line breaks and spaces may not stand in an address.
    target = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url) if url else ""
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {target}"] if target else []), f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type: application/http; msgtype=response",
        *([f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """The data as a gzip member without name or time, so that equal data give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, *, file_bytes: int = 1 << 30, least_bytes: int = 100,
    date: str = "2026-01-01T00:00:00Z", ranges: int | None = None,
) -> None:
    """Write one record per row of ``pages`` (id, url, payload) to WARC files in ``folder``, with a manifest beside them.

    ``payload`` is binary; a null one is empty, and a null url is left out. Payloads shorter than ``least_bytes`` are stored
    as often as they occur. Rows with equal ids are all written; the copies of one id never refer to each other, and rows
    without an id refer to none. Files
    end with the record that takes them to ``file_bytes`` or beyond. An empty table gives a manifest without files. The
    folder must be one that the workers can open: a mounted path or an address that pyarrow knows.
    """
    payload = F.coalesce("payload", F.lit(b""))
    named = pages.select("id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    attempt = f"{folder}/_writing-{uuid.uuid4().hex}"
    named.select("id", "digest", "size").write.parquet(f"{attempt}/_digests")
    holders = with_first_holders(spark.read.parquet(f"{attempt}/_digests"), least_bytes).where("refers_to IS NOT NULL")
    holders = holders.select("id", "digest", "refers_to").distinct()
    points = sample_split_points(pages, [F.col("id")], ranges or default_buckets(pages))
    # What a record refers to travels as a row of its own just before it, so payloads are shuffled only once.
    found = holders.unionByName(named.drop("size"), allowMissingColumns=True)
    dealt = with_range_bucket(found, [F.col("id")], points, "range").repartitionById(len(points) + 1, "range")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the sorted rows of a task and give a row for each file."""
        files, base = fs.FileSystem.from_uri(attempt)
        files.create_dir(base, recursive=True)
        out, done, current, roll, known = None, [], None, 0, (None, None, None)

        def close() -> None:
            out.close()
            done.append({"file": f"pages-{current:06d}-{roll:05d}.warc.gz", "written": temporary, "records": records, "bytes": size})

        for batch in slices(batches):
            for place, page_id, url, data, digest, refers_to in zip(*(batch[c] for c in ("range", "id", "url", "payload", "digest", "refers_to")), strict=True):
                if refers_to.is_valid:
                    known = (page_id, digest, refers_to.as_py())
                    continue
                if out and (place.as_py() != current or size >= file_bytes):
                    close()
                    out, roll = None, roll + 1 if place.as_py() == current else 0
                if not out:
                    current, temporary, records, size = place.as_py(), f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{base}/{temporary}", compression=None)
                holder = known[2] if known[:2] == (page_id, digest) else None
                member = gzip_member(record(page_id.as_py(), url.as_py(), data.as_py(), digest.as_py(), holder, date))
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("written", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Give files their final names; one that has its name already was moved by an earlier try."""
        files, base = fs.FileSystem.from_uri(attempt)
        for batch in batches:
            for name, written in zip(batch["file"], batch["written"], strict=True):
                source, target = f"{base}/{written}", f"{base.rsplit('/', 1)[0]}/{name}"
                if files.get_file_info(source).type != fs.FileType.NotFound:
                    files.move(source, target)
                elif files.get_file_info(target).type == fs.FileType.NotFound:
                    raise FileNotFoundError(source)
            yield batch

    kinds = "file string, written string, records long, bytes long"
    dealt.sortWithinPartitions("range", "id", "digest", F.col("refers_to").asc_nulls_last()).mapInArrow(write, kinds).write.parquet(f"{attempt}/_files")
    reported = spark.read.parquet(f"{attempt}/_files")
    reported.mapInPandas(commit, kinds).select("file", "records", "bytes").write.parquet(f"{folder}/manifest")


def read_records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    data = bytearray()
    for some in stream:
        data += some
        at = 0
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
            size = int(headers["Content-Length"])
            if len(data) < end + size + 8:
                break
            yield headers, bytes(data[end + 4 : end + 4 + size])
            at = end + size + 8
        del data[:at]
    if data:
        raise ValueError("a record is cut off")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest of ``folder`` names.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``, which is null for revisits. A stored
    payload that does not match its digest stops the job.
    """
    names = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"

    def blocks(files: fs.FileSystem, path: str) -> Iterator[bytes]:
        with files.open_input_stream(path, compression=None) as source:
            unpacker = zlib.decompressobj(31)
            while packed := source.read(READ_BYTES):
                while packed:
                    # A block may unpack to far more than it holds, so it is unpacked in steps.
                    yield unpacker.decompress(packed, READ_BYTES)
                    packed = unpacker.unconsumed_tail or unpacker.unused_data
                    if unpacker.eof:
                        unpacker = zlib.decompressobj(31)
            yield unpacker.flush()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                for headers, block in read_records(blocks(files, f"{base}/{name}")):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, stored = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                    ids = [int(number) if (number := headers.get(x, "")[10:-1]) else None for x in ("WARC-Record-ID", "WARC-Refers-To")]
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    rows.append((ids[0], headers.get("WARC-Target-URI"), headers["WARC-Type"], ids[1], digest, size, payload if stored else None))
                    held += len(block)
                    if held > READ_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = [x.split()[0] for x in names.split(", ")]
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(default_buckets(manifest), "file").mapInPandas(read, names)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and read the records back: what was stored, and where the payload of a repeated page is."""
    folder = work_dir(spark, "archives")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(spark, pages.select(F.col("page_id").alias("id"), "url", F.encode(text_or_empty("html"), "UTF-8").alias("payload")), folder)
    return read_archives(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
