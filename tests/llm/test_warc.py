"""WARC archives: round trip, and salvage of archives damaged on purpose."""

from __future__ import annotations

import gzip
import os
import random

from tillpoint.llm import warc
from tillpoint.llm.warc import payload_digest, read_archives, record_bytes, salvage, write_archives

DATE = "2024-01-01T00:00:00Z"


def test_round_trip(spark, tmp_path):
    big = "".join(chr(65 + i * i % 57) for i in range(1 << 24))
    pages = [(1, "http://a.example/ä b", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "x\r\ny", "WARC/1.1\r\n\r\n\r\n"),
             (6, "u", big), (None, "n", "no id"), (7, "u", "\x1f\x8b\x08 é")]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, member string")
    write_archives(df, str(tmp_path / "w"))
    got = {r.record_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert all(r.problem is None for r in got.values()) and len(got) == len(pages)
    for page_id, _, html in pages:
        r, payload = got[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        other = {1: "urn:page:2", 3: "urn:page:4"}.get(page_id)
        assert (r.record_type, r.refers_to) == ("revisit" if other else "response", other)
        assert other or r.payload == payload


def test_small_pages_are_written_whole(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id int, url string, html string")
    write_archives(df, str(tmp_path / "w"), min_revisit_bytes=3)
    got = read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted(r.record_id for r in got if r.record_type == "revisit") == ["urn:page:3"]


def records(count: int) -> list[bytes]:
    return [record_bytes(i, f"http://h.example/{i}", f"page {i} ".encode() * 50, None, DATE) for i in range(count)]


def test_recovers_behind_damage():
    plain = records(6)
    zipped = [gzip.compress(r) for r in plain]
    for parts in (plain, zipped):
        damaged = bytearray(parts[2])
        damaged[len(damaged) // 2] ^= 255
        data = parts[0] + b"rubbish" + parts[1] + bytes(damaged) + parts[3] + parts[4][:-9] + parts[5] + b"WARC/1.1\r\n"
        rows = list(salvage(data))
        # The zipped record 4 lacks only the member's end: its content is whole and fits its digest.
        assert [r["record_id"][-1] for r in rows if "problem" not in r] == list("0135" if parts is plain else "01345")
        assert sum(r["length"] for r in rows) == len(data)
        gaps = [(r["start"], r["length"]) for r in rows if "problem" in r]
        assert gaps[0] == (len(parts[0]), 7) and len(gaps) == 4


def test_recovers_inside_a_member():
    # Records and members damaged on purpose.
    plain = [record_bytes(i, None, random.Random(i).randbytes(3000).hex().encode(), None, DATE) for i in range(6)]
    found = lambda data: "".join(r["record_id"][-1] for r in salvage(data) if "problem" not in r)
    gaps = lambda data: [r["problem"] for r in salvage(data) if "problem" in r]
    bad = bytearray(plain[2])
    bad[len(bad) // 2] ^= 255
    for level in (0, 9):  # stored as they are, and compressed
        whole = gzip.compress(b"".join(plain[:2]) + bytes(bad) + b"".join(plain[3:5]), level)
        behind = gzip.compress(plain[5], level)
        assert found(whole + behind) == "01345"
        assert gaps(whole + behind) == [f"bytes {len(plain[0]) * 2} to {len(plain[0]) * 3} in the gzip member: payload does not match its digest"]
        sound = gzip.compress(b"".join(plain[:5]), level)
        cut = sound[: len(sound) * 7 // 10]
        assert found(cut) == "012" and gaps(cut) == ["gzip member has no end"]
        assert found(cut + behind) == "0125" and gaps(cut + behind)
        assert found(sound[:-8] + behind) == "012345"


def test_gaps_are_rows(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(records(2)) + b"tail")
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = read_archives(spark, str(tmp_path), with_payload=False).collect()
    assert [(r.problem is None, os.path.basename(r.archive)) for r in rows] == [(True, "a.warc")] * 2 + [(False, "a.warc")]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id int, url string, html string"), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0


def test_archives_are_cut_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_CHUNK", 2_000)
    pages = spark.createDataFrame([(i, "http://a.net", random.Random(i).randbytes(700).hex()) for i in range(60)], "page_id int, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "w"), file_bytes=8_000)
    sizes = [f.stat().st_size for f in (tmp_path / "w").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) < 16_000
    assert read_archives(spark, str(tmp_path / "w")).where("problem is null").count() == 60
