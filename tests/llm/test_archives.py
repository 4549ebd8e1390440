import gzip
import hashlib
import io
import os

from loom.llm.warc import read_archives, record, records_of, sha1_text, write_archives

DATE = "2024-01-01T00:00:00Z"


def test_pages_come_back_from_their_archives(spark, scratch_dir):
    long = "long é " * 600_000
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://a/4\r\nX: y", ""), (5, "u", long), (5, "u", long),
            (None, "u", "same"), (None, None, "alone"), (7, "u", "a\r\n\r\nb"), (8, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, latest string").repartition(3)
    written = write_archives(pages, f"{scratch_dir}/archive", DATE, file_bytes=300)
    assert written.count() > 3 and sorted(os.listdir(f"{scratch_dir}/archive")) == sorted(r.file for r in written.collect())
    found = read_archives(spark, f"{scratch_dir}/archive").collect()
    assert len(found) == len(rows) and not any(r.fault for r in found)
    kinds = {(r.record_id, r.record_type, r.refers_to) for r in found if r.record_id.startswith("urn:page")}
    assert kinds == {("urn:page:1", "revisit", "urn:page:2"), ("urn:page:2", "response", None), ("urn:page:3", "revisit", "urn:page:4"),
                     ("urn:page:4", "response", None), ("urn:page:5", "response", None), ("urn:page:7", "response", None), ("urn:page:8", "response", None)}
    by_digest = {sha1_text((html or "").encode()): len((html or "").encode()) for _, _, html in rows}
    assert all(by_digest[r.payload_digest] == r.payload_bytes for r in found)
    assert all(sha1_text(r.payload) == r.payload_digest for r in found if r.record_type == "response")
    kept_apart = write_archives(pages, f"{scratch_dir}/apart", DATE, least_bytes=5)
    assert kept_apart.count() and read_archives(spark, f"{scratch_dir}/apart", False).where("record_type = 'revisit'").count() == 0


def test_no_pages_give_no_records(spark, scratch_dir):
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none", DATE).count() == 0
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_archive_members_are_standard_gzip():
    text = gzip.decompress(record("response", "urn:x:1", "http://a", DATE, b"body")).decode()
    head, _, rest = text.partition("\r\n\r\n")
    assert head.startswith("WARC/1.1\r\nWARC-Type: response") and rest.endswith("\r\n\r\nbody\r\n\r\n")
    assert f"Content-Length: {len(rest) - 4}" in head


def test_damaged_records_are_reported_and_passed_over():
    # The damage is made up for this test.
    whole = [record("response", f"urn:x:{i}", "u", DATE, hashlib.sha256(bytes([i])).digest() * 50) for i in range(4)]
    changed = gzip.compress(gzip.decompress(whole[1]).replace(b"200 OK", b"404 OK"))
    broken = whole[2][:60] + b"\0\0\0" + whole[2][63:]
    short = gzip.compress(gzip.decompress(whole[1])[:-30])
    found = list(records_of(io.BytesIO(whole[0] + changed + broken + short + b"noise" + whole[3])))
    ids = [r.get("record_id") for r in found if not r["fault"]]
    assert ids == ["urn:x:0", "urn:x:3"] and {r["fault"] for r in found} >= {None, "the block digest differs"}
    assert found[1]["offset"] == len(whole[0]) and any("early" in (r["fault"] or "") for r in found)
    cut = list(records_of(io.BytesIO(whole[0] + whole[1][:-40])))
    assert cut[0]["fault"] is None and cut[1]["fault"] and len(cut) == 2
    assert list(records_of(io.BytesIO(b""))) == []
