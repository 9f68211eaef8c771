import base64
import gzip
import hashlib
import os

import pytest
import zstandard

from dockyard.llm import archives


def pages(spark):
    rows = [(i, f"http://x.example/{i}", f"<p>page {i}</p>" * (i % 50)) for i in range(400)]
    rows += [(900, None, None), (901, "http://a b", ""), (902, "u", "é\r\n\r\nWARC/1.1"), (903, "u", "é\r\n\r\nWARC/1.1"), (904, "u", "x" * 300_000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip_with_revisits(spark, tmp_path):
    docs = pages(spark)
    pages(spark).coalesce(3).write.parquet(f"{tmp_path}/pages.parquet")
    html = {r.page_id: (r.html or "").encode() for r in docs.collect()}
    got = {r.page_id: r for r in archives.archived_pages(spark, str(tmp_path)).collect()}
    assert got.keys() == html.keys()
    for i, payload in html.items():
        first = max(j for j, other in html.items() if other == payload)
        assert got[i].problem is None and got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", first))


def test_a_task_fills_several_archives(spark, tmp_path):
    rows = spark.range(1000, numPartitions=1).selectExpr("concat('urn:', id) record_id", "'u' uri", "cast(sha2(string(id), 512) AS binary) payload", "string(null) refers_to")
    names = archives.write_archives(rows, str(tmp_path / "out"), archive_bytes=20_000)
    got = archives.read_archives(spark, str(tmp_path / "out"), names)
    assert names.count() > 3
    assert sorted(r.record_id for r in got.collect()) == sorted(f"urn:{i}" for i in range(1000))


def test_small_payloads_need_not_refer(spark):
    got = {r.page_id: r.refers_to for r in archives.with_revisits(pages(spark), least=5).collect()}
    assert got[900] is None and got[901] is None and got[902] == 903


def test_each_frame_is_one_record_behind_the_dictionary():
    records = [archives.write_record(f"urn:{i}", f"http://x.example/{i}", b"<html>some page text</html>" * i, None) for i in range(300)]
    data = b"".join(archives._archive(iter(records), 1 << 30))
    assert int.from_bytes(data[:4], "little") == archives.DICTIONARY_FRAME
    assert [r["record_id"] for r in archives.read_archive(data)] == [f"urn:{i}" for i in range(300)]
    size = int.from_bytes(data[4:8], "little")
    packed = zstandard.ZstdCompressor().compress(data[8 : 8 + size])
    again = data[:4] + len(packed).to_bytes(4, "little") + packed + data[8 + size :]
    assert sum(r["problem"] is None for r in archives.read_archive(again)) == 300


@pytest.mark.parametrize(
    "spoil, problem",
    [
        (lambda r: r.replace(b"WARC/1.1", b"HTTP/1.1", 1), "headers"),
        (lambda r: r[:-1], "length"),
        (lambda r: r.replace(b"hello", b"HELLO"), "digest"),
    ],
)
def test_damaged_records_are_named(spoil, problem):
    record = spoil(archives.write_record("urn:1", "u", b"hello", None))  # deliberately corrupted for the test
    assert archives.read_record(record)["problem"] == problem


def test_damaged_and_empty_archives(spark, tmp_path):
    record = archives.write_record("urn:1", "u", os.urandom(5000), None)
    frame = zstandard.ZstdCompressor().compress(record)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:100])  # deliberately cut off for the test
    (tmp_path / "none.warc.zst").write_bytes(b"")
    (tmp_path / "other.gz").write_bytes(gzip.compress(record))
    got = archives.read_archives(spark, str(tmp_path)).collect()
    assert sorted(str(r.problem) for r in got) == ["None", "frame"]


def test_reading_goes_on_after_damage():
    frames = [zstandard.ZstdCompressor(write_checksum=True).compress(archives.write_record(f"urn:{i}", "u", os.urandom(3000), None)) for i in range(6)]
    frames[1] = frames[1][:1500] + bytes(20) + frames[1][1520:]  # deliberately damaged for the test, as are the next two
    frames[3], frames[4] = frames[3][:700], frames[4][:-9]
    got = [r.get("record_id") or r["problem"] for r in archives.read_archive(b"".join(frames))]
    assert got == ["urn:0", "frame", "urn:2", "frame", "urn:5"]
