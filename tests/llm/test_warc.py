"""Archives: round trip, and salvage of archives that the tests damage on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from yardline.llm.warc import read_archives, salvage, write_archives
from yardline.llm.workspace import new_folder


def record(k: int, payload: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{k}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


RECORDS = [record(k, f"payload {k} ".encode() * (k + 1) + b"\r\n\r\nWARC/1.1\r\n") for k in range(8)]


def covering(data: bytes):
    """The records and gaps, which must cover every byte once."""
    records = list(salvage(data))
    assert [r.start for r in records] == [0, *(r.end for r in records[:-1])] and records[-1].end == len(data)
    return records


def found(data: bytes):
    records = covering(data)
    return [int(r.headers["warc-record-id"][10:-1]) for r in records if r.gap is None], [r for r in records if r.gap]


@pytest.mark.parametrize("encode", [bytes, gzip.compress])
def test_intact_archives_have_no_gaps(encode):
    assert found(b"".join(map(encode, RECORDS))) == (list(range(8)), [])


@pytest.mark.parametrize("encode", [bytes, gzip.compress])
@pytest.mark.parametrize("damage", ["flip", "cut", "insert", "zero"])
def test_one_damaged_record_costs_no_other(encode, damage):
    parts = list(map(encode, RECORDS))
    middle = len(parts[3]) - 20 if encode is bytes else len(parts[3]) // 2
    start, rest = parts[3][:middle], parts[3][middle:]
    parts[3] = {
        "flip": start + bytes([rest[0] ^ 0x55]) + rest[1:],
        "cut": start,
        "insert": start + b"junk" + rest,
        "zero": b"\0" * len(parts[3]),
    }[damage]
    ids, gaps = found(b"".join(parts))
    assert ids == [0, 1, 2, 4, 5, 6, 7]
    assert len(gaps) == 1 and (gaps[0].start, gaps[0].end) == (len(b"".join(parts[:3])), len(b"".join(parts[:4])))


def test_an_archive_gzipped_in_one_piece_reads_back_in_full():
    damaged = b"".join([*RECORDS[:3], RECORDS[3][:-9], *RECORDS[4:]])
    data = b"junk" + gzip.compress(b"".join(RECORDS)) + gzip.compress(damaged) + RECORDS[0]
    records = list(salvage(data))
    ids = [r.gap or int(r.headers["warc-record-id"][10:-1]) for r in records]
    assert ids[1:9] == list(range(8)) and ids[9:12] == [0, 1, 2] and ids[13:] == [4, 5, 6, 7, 0]
    assert [k for k, r in enumerate(records) if r.gap] == [0, 12] and "of what the gzip member holds" in ids[12]
    member = len(gzip.compress(b"".join(RECORDS)))
    assert {(r.start, r.end) for r in records[1:9]} == {(4, 4 + member)}


def test_records_before_the_damage_of_a_long_gzip_member_are_saved():
    pick = random.Random(2)
    records = [record(k, pick.randbytes(5000)) for k in range(60)]
    member = gzip.compress(b"".join(records))
    for data in (member[:200_000], member[:200_000] + b"\xff" * 99 + member[200_100:]):
        ids, gaps = found(data + gzip.compress(records[-1]))
        assert ids[-1] == 59 and ids[:-1] == list(range(len(ids) - 1)) and len(ids) > 37
        assert [(g.start, g.end) for g in gaps] == [(0, len(data))]


def test_a_response_is_as_long_as_its_payload_whatever_its_header_says():
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n" + b"x" * 100
    head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n"
    (only,) = salvage(head.encode() + http + b"\r\n\r\n")
    assert only.payload_bytes == len(only.payload) == 100


def test_random_bytes_never_break_the_reader():
    pick = random.Random(1)
    for _ in range(300):
        data = bytearray(b"".join(pick.choice([bytes, gzip.compress])(r) for r in RECORDS[:4]))
        for _ in range(pick.randint(1, 5)):
            data[pick.randrange(len(data))] = pick.randrange(256)
        covering(bytes(data))
    assert list(salvage(b"")) == []


def test_pages_round_trip(spark):
    pages = [(4, "http://a/ b\r\nc", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (1, "u", ""), (5, "u", "WARC/1.1\r\n\r\n\r\n"), (None, "u", "x"), (7, "u", "x")]
    path = new_folder(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = read_archives(spark, path).collect()
    assert all(r.gap is None for r in rows)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload.decode()) for r in rows}
    assert got == {
        "<urn:page:4>": ("revisit", "<urn:page:2>", 9, ""), "<urn:page:2>": ("response", None, 9, "<p>é</p>"),
        "<urn:page:3>": ("revisit", "<urn:page:1>", 0, ""), "<urn:page:1>": ("response", None, 0, ""),
        "<urn:page:5>": ("response", None, 14, "WARC/1.1\r\n\r\n\r\n"),
        "<urn:page:>": ("response", None, 1, "x"), "<urn:page:7>": ("response", None, 1, "x"),
    }
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert {r.payload_digest for r in rows if r.payload_bytes == 9} == {digest}


def test_small_payloads_are_never_revisits_below_the_limit(spark):
    path = new_folder(spark, "archives")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_archives(pages, path, min_revisit_bytes=3)
    assert sorted(r.record_id for r in read_archives(spark, path).where("record_type = 'revisit'").collect()) == ["<urn:page:4>"]


def test_damaged_files_are_read_in_part(spark, tmp_path: Path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(RECORDS[0]) + b"lost" + gzip.compress(RECORDS[1]))
    (tmp_path / "b.warc").write_bytes(b"")
    rows = read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.gap is None for r in rows] == [True, False, True] and rows[1].end - rows[1].start == 4
