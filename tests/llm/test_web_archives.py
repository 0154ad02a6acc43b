"""Web archives: every page comes back, and any record can be read alone."""

import base64
import gzip
import hashlib
import io

import pytest

from riskstream.llm import web_archives as wa

# Pages made up for the test; ``digest``, ``payload`` and ``copies`` clash with names used inside.
PAGES = [
    (1, "http://a.example/", "<p>one</p>", "x"), (2, "http://b.example/", "<p>one</p>", "x"),
    (7, None, "<p>one</p>", None), (3, "http://c.example/ü?q=a b\r\nWARC-Type: x", None, "x"),
    (4, "", "", "x"), (5, "u", "line\r\n\r\nWARC/1.1\r\n\r\nend\r\n\r\n", "x"),
    (6, "u", "é🙂" * 200_000, "x"), (-8, "u", "alone", "x"), (None, "u", "alone", "x"),
    (9, "u", "same row", "x"), (9, "u", "same row", "x")]
SCHEMA = "page_id long, url string, html string, digest string"


def expected(pages):
    out = []
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        ids = [i for i, _, other, *_ in pages if (other or "").encode() == payload and i is not None]
        repeats = page_id is not None and page_id != max(ids)
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "revisit" if repeats else "response", max(ids) if repeats else None))
    return sorted(out, key=repr)


def round_trip(pages, scratch):
    written = wa.write_archives(pages, f"{scratch}/streams")
    return written, wa.normalise_archives(written, f"{scratch}/records")


def test_pages_come_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    _, archives = round_trip(pages, scratch)
    assert sorted(map(tuple, wa.read_pages(archives).collect()), key=repr) == expected(PAGES)


def test_registered_query(spark, scratch):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    found = wa.archived_pages(spark, scratch)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(PAGES)


def test_empty_table(spark, scratch):
    _, archives = round_trip(spark.createDataFrame([], SCHEMA), scratch)
    assert wa.read_pages(archives).collect() == []


def test_records_are_members_of_their_own(spark, scratch):
    written, archives = round_trip(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), scratch)
    [stream], [records] = written.collect(), archives.collect()
    whole = gzip.open(stream.path).read()
    assert gzip.open(records.path).read() == whole
    sequence = [*wa.read_records(io.BytesIO(whole))]
    archive = wa.IndexedArchive(records.path)
    assert len(archive.index) == len(sequence) == len(PAGES)
    for number in reversed(range(len(sequence))):
        assert archive.record(number) == sequence[number]


def test_archives_roll_over(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(PAGES, SCHEMA).coalesce(1)
    monkeypatch.setattr(wa, "ARCHIVE_BYTES", 1)
    batches = wa.with_references(rows).toArrow().to_batches()
    assert len([*wa._write(iter(batches), scratch)]) == len(PAGES)


def test_small_payloads_are_not_revisited(spark, scratch):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    refers = {r.page_id: r.refers_to for r in wa.with_references(pages, least_bytes=11).collect()}
    assert set(refers.values()) == {None}


@pytest.mark.parametrize("damage", [lambda b: b[:-12], lambda b: b"x" + b])
def test_damaged_archives_are_reported(damage):
    record = wa.page_record(1, "u", b"some payload", "D")
    with pytest.raises(ValueError):
        [*wa.read_records(io.BytesIO(damage(record)))]
