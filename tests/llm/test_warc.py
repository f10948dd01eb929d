"""Archived pages read back whole, from archives compressed as one stream. The pages are made up here."""

import gzip
import hashlib

import pytest

from scoutline.llm import warc
from scoutline.session import new_output_dir

COPY = "<p>a page that others have too</p>" * 9
PAGES = [
    (7, "http://a.invalid/x y\r\nWARC-Type: é", COPY),
    (3, "http://b.invalid/", COPY),
    (9_007_199_254_740_993, None, COPY),
    (4, "", "short"),
    (5, "http://c.invalid/", "short"),
    (6, "http://c.invalid/", None),
    (8, "http://c.invalid/", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 30_000),
    (8, "http://c.invalid/", "é" * 70),
    (None, "http://c.invalid/", COPY),
]


def pages_of(spark, rows):
    """With a column that the archives use as a name of their own."""
    return spark.createDataFrame([(*row, "d") for row in rows], "page_id long, url string, html string, digest string")


def folder_of(spark):
    return warc._local(new_output_dir(spark, "warc"))


def test_pages_come_back_whole(spark):
    folder = folder_of(spark)
    whole = warc.write_archives(pages_of(spark, PAGES).repartition(2), f"{folder}/whole", archive_bytes=2000)
    rows = warc.read_archives(warc.normalise_archives(whole, f"{folder}/records")).collect()
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        again = html == COPY and page_id != 3
        told = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), told, "revisit" if again else "response", 3 if again else None, None if again else payload))
    found = [(*row[:5], None if row.payload is None else bytes(row.payload)) for row in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_every_record_is_a_member_of_its_own(spark, tmp_path):
    whole = warc.write_archives(pages_of(spark, PAGES).coalesce(1), f"{folder_of(spark)}/whole")
    source, target = whole.first().file, str(tmp_path / "records.warc.gz")
    assert warc.normalise_archive(source, target) == len(PAGES)
    with gzip.open(source) as before, gzip.open(target) as after:
        assert before.read() == after.read()
    with open(target, "rb") as archive, open(target + warc.INDEX_SUFFIX) as index:
        entries = [line.rstrip("\n").split("\t") for line in index]
        ends = [0]
        for offset, length, kind, record_id in reversed(entries):
            names, _ = warc.read_member(archive, int(offset), int(length))
            assert (names["warc-type"], names["warc-record-id"]) == (kind, record_id)
        for offset, length, _, _ in entries:
            assert int(offset) == ends[-1]
            ends.append(int(offset) + int(length))


def test_damaged_archives_are_refused(tmp_path):
    # made-up archives: one cut off inside its record, one that isn't an archive
    for content, error in ((b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", EOFError), (b"<html>", ValueError)):
        source = tmp_path / "source.warc.gz"
        source.write_bytes(gzip.compress(content))
        with pytest.raises(error):
            warc.normalise_archive(str(source), str(tmp_path / "target.warc.gz"))


def test_no_pages(spark):
    folder = folder_of(spark)
    whole = warc.write_archives(pages_of(spark, []), f"{folder}/whole")
    assert warc.read_archives(warc.normalise_archives(whole, f"{folder}/records")).count() == 0
