"""Archives round trip exactly, whatever the rows. All pages are made up for these tests."""

import glob
import gzip
import hashlib
import os

import pytest

from feedframe.llm.warc import read_archives, read_records, write_archives

LONG = b"<p>said again and again</p>" * 10
PAGES = [
    (5, "http://a.example/1", LONG), (3, None, LONG), (9, "http://a.example/with space\r\nX: y", LONG), (4, "", b"short"), (6, "u", b"short"),
    (7, "u", None), (8, "u", b""), (10, "u", b"\r\n\r\nWARC/1.1\r\n\r\n" * 9), (11, "ü", bytes(range(256)) * 40_000), (12, "u", b"x" * 100), (13, "u", b"x" * 100),
    (14, "u", b"x" * 99), (15, "u", b"x" * 99), (16, "u", b"twice" * 30), (16, "u", b"twice" * 30), (None, "u", b"no id"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*x, 1, "d") for x in PAGES], "id long, url string, payload binary, range int, digest string").repartition(3)


def files(folder) -> dict[str, bytes]:
    return {os.path.basename(p): open(p, "rb").read() for p in glob.glob(f"{folder}/*.warc.gz")}


def test_pages_come_back_with_repeats_stored_once(spark, pages, tmp_path):
    write_archives(spark, pages, str(tmp_path / "w"), file_bytes=2000, ranges=3)
    found = sorted(read_archives(spark, str(tmp_path / "w")).collect(), key=lambda r: r.id or 0)
    first = {}
    for page_id, _, payload in sorted(PAGES, key=lambda x: x[0] or 0):
        first.setdefault(payload or b"", page_id)
    assert len(found) == len(PAGES)
    for row, (page_id, url, payload) in zip(found, sorted(PAGES, key=lambda x: x[0] or 0), strict=True):
        payload = payload or b""
        again = len(payload) >= 100 and first[payload] != page_id
        assert (row.id, row.payload_bytes, row.payload_digest) == (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first[payload]) if again else ("response", None))
        assert row.payload == (None if again else payload)
        assert row.url == (url.replace(" ", "%20").replace("\r\n", "%0D%0A") if url else None)


def test_equal_rows_give_equal_files(spark, pages, tmp_path):
    for name in ("a", "b"):
        write_archives(spark, pages, str(tmp_path / name), file_bytes=2000, ranges=3)
    assert files(tmp_path / "a") == files(tmp_path / "b") and len(files(tmp_path / "a")) > 3
    for data in files(tmp_path / "a").values():
        assert sum(1 for _ in read_records(iter([gzip.decompress(data)])))


def test_no_pages_give_no_records(spark, pages, tmp_path):
    write_archives(spark, pages.limit(0), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0
