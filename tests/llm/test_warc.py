import gzip
import hashlib

import pytest

from farebox.llm import warc
from farebox.llm.warc import read_archive, url_key, write_archive


@pytest.mark.parametrize("block", [2000, 2])
def test_round_trip(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", block)
    monkeypatch.setattr(warc, "READ_BYTES", 1000)
    same, short = "<p>é</p>" * 40, "<p>x</p>"
    rows = [(5, "http://a.example.com/1", same), (3, "http://a.example.com/2?q= 1", same), (9, None, same), (1, "https://b.example.org", short), (2, "https://b.example.org", short)]
    rows += [(4, "http://a.example.com/1", None), (6, "x", ""), (7, "http://c.example.com/big\r\nline", "WARC/1.1\r\n\r\n" * 200_000), (5, "http://a.example.com/1", same)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    folder = f"{tmp_path}/archive"
    write_archive(pages, folder)
    out = read_archive(spark, folder, pages.select("url")).collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        first = 3 if html == same and page != 3 else None
        want.append((page, "revisit" if first else "response", first, len(data), hashlib.sha256(data).hexdigest(), None if first else data))
    key = lambda r: str(r[:4])
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in out), key=key) == sorted(want, key=key)
    assert {r.page_id: r.url for r in out}[3] == "http://a.example.com/2?q= 1"
    for file in tmp_path.glob("archive/*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    found = read_archive(spark, folder, ["http://a.example.com/1", "https://b.example.org", "http://missing.example.com/"])
    assert sorted(r.page_id for r in found.collect()) == [1, 2, 4, 5, 5]


def test_empty_table_and_keys(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/none")
    assert read_archive(spark, f"{tmp_path}/none", [None, "http://a"]).collect() == []
    assert url_key("http://WWW.a.example.com/Path?x=1") == "com,example,a,www)/Path?x=1" and url_key(None) == ")"
