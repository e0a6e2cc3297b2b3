"""WARC archives: exact round trips, revisits and damaged files."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from chainsmith.llm.warc import archived_pages, read_records, warc_record

LONG = "é" * 400_000
PAGES = [
    (1, "http://a.example/\r\nX: y", "x" * 1000), (2, None, "x" * 1000), (3, "u", "x" * 999), (4, "u", "x" * 999),
    (5, "u", None), (6, "u", ""), (7, "u", LONG), (8, "u", LONG), (8, "u", LONG), (9, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
]


def test_pages_survive_the_round_trip(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(spark, str(tmp_path)).collect()), key=repr)
    holder = {"x" * 1000: 2, LONG: 8}
    want = []
    for page, _, html in PAGES:
        body = (html or "").encode()
        other = holder.get(html, page)
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "response" if other == page else "revisit", None if other == page else other))
    assert got == sorted(want, key=repr)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0


def record(payload: bytes, digest: str | None = None) -> bytes:
    return warc_record(dict(record_id="urn:page:1", target_uri="http://a.example/", refers_to=None, payload=payload,
                            payload_bytes=len(payload), payload_digest=digest or hashlib.sha1(payload).hexdigest()))


def test_each_record_is_a_gzip_member_with_its_payload():
    archive = record(b"one") + record(b"") + record(b"three" * 500_000)
    assert gzip.decompress(archive).count(b"WARC/1.1\r\n") == 3
    assert [r["payload"] for r in read_records(io.BytesIO(archive))] == [b"one", b"", b"three" * 500_000]


def test_damage_is_noticed():
    # Deliberately damaged archives, made up for the test.
    assert [r["digest_ok"] for r in read_records(io.BytesIO(record(b"a", "00" * 20) + record(b"a")))] == [False, True]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record(b"a" * 5000)[:-30])))
