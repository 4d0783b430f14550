import gzip
import io
import random

import pytest

from erawise.llm.web_archive import read_archives, read_records, record_bytes, sha1_digest, write_archives

PAGES = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "x\r\ny: z", ""), (5, "http://ü", "é" * 100_000),
         (6, "http://c", "a\r\n\r\nContent-Length: 7\r\n\r\nWARC/1.1"), (0, "http://d", "same"), (7, "", "same"), (7, "", "same")]


@pytest.mark.parametrize("least", [0, 1, 10])
def test_pages_come_back_whole(spark, tmp_path, least):
    frame = spark.createDataFrame([(i, u, h, 1) for i, u, h in PAGES], "page_id long, url string, html string, digest int")
    folder = f"file://{tmp_path}/warc"
    archives = write_archives(frame, folder, min_revisit_bytes=least, archive_bytes=100)
    found = sorted(read_archives(archives, folder).collect(), key=lambda r: r.page_id)
    assert len(found) == len(PAGES)
    for row, (page_id, _, html) in zip(found, sorted(PAGES, key=lambda p: p[0])):
        data = (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "") == (html or ""))
        revisit = first < page_id and len(data) >= least
        assert (row.page_id, row.problem, row.payload_bytes, row.payload_digest) == (page_id, None, len(data), sha1_digest(data))
        assert (row.record_type, row.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == data


class Dripping(io.BytesIO):
    """A stream that gives a few bytes at a time."""

    def read(self, size=-1):
        return super().read(min(size, random.randrange(1, 50)))


def test_records_are_read_piece_by_piece_and_each_is_a_gzip_member():
    members = [record_bytes(i, "u", b"payload %d " % i * 300, None) for i in range(5)]
    assert [r.fields["warc-record-id"] for r in read_records(Dripping(b"".join(members)))] == [f"<urn:page:{i}>" for i in range(5)]
    assert gzip.decompress(members[3]).startswith(b"WARC/1.1\r\n")


def test_damage_is_reported():
    good = record_bytes(1, "u", b"payload", None)
    plain = gzip.decompress(good)
    # Deliberately corrupted records, made for this test.
    changed = gzip.compress(plain.replace(b"\r\n\r\npayload", b"\r\n\r\npaYload"))
    longer = gzip.compress(plain.replace(b"payload", b"payload and more"))
    found = list(read_records(io.BytesIO(changed + longer + good + good[:-20])))
    assert [r.problem for r in found[:3]] == ["wrong block digest", "wrong content length", None]
    assert found[3].problem and not found[3].fields and len(found) == 4
    assert list(read_records(io.BytesIO(b"")) ) == []
    assert [r.fields for r in read_records(io.BytesIO(b"not gzip"))] == [{}]


def test_no_pages(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(frame, f"file://{tmp_path}"), f"file://{tmp_path}").count() == 0
