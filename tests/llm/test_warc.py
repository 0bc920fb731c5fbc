"""Archives written and read back, cut at every kind of place (all pages are made up)."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

from tessera.llm.warc import read_archives, records_between, write_archives

PAGES = "url string, page_id long, digest int, html string"


def made_up_pages():
    rng = random.Random(3)
    long = "".join(rng.choices("abc <>\r\nüß\U0001f600", k=300_000))
    pages = [("http://a.example/", 1, "x" * 1000), ("http://b.example/", 2, "x" * 1000),
             ("http://c.example/", 3, "x" * 999), ("http://d.example/", 4, "x" * 999),
             ("http://e.example/\r\nWARC-Type: request", 5, ""), (None, 6, None), ("", None, "x" * 1000),
             ("http://f.example/", 7, long), ("http://g.example/", 9, long), ("http://g.example/", 9, long),
             (None, None, "y" * 2000), (None, None, "y" * 2000), ("http://h.example/", 10, "WARC/1.1\r\n\r\n")]
    pages += [(f"http://{i}.example/", i, "".join(rng.choices("abcdefgh", k=rng.randrange(3000))))
              for i in range(100, 160)]
    return pages


def expected(pages):
    rows = []
    for _, page_id, html in pages:
        payload = (html or "").encode()
        same = [i for _, i, h in pages if (h or "").encode() == payload and i is not None]
        original = max(same) if len(payload) >= 1000 and same else page_id
        revisit = original != page_id
        rows.append((page_id, "revisit" if revisit else "response", len(payload),
                     hashlib.sha1(payload).hexdigest(), original if revisit else None))
    return sorted(rows, key=repr)


def page(urn):
    return int(urn[9:]) if urn and urn != "urn:page:" else None


def test_every_cut_reads_every_record_once(spark, tmp_path):
    pages = made_up_pages()
    df = spark.createDataFrame([(u, i, 0, h) for u, i, h in pages], PAGES).repartition(3)
    folder = f"file://{tmp_path}/archives"
    write_archives(df, folder)
    for size in (4_000, 64 << 20):
        rows = read_archives(spark, folder, with_payload=True, range_bytes=size).collect()
        got = [(page(r["record_id"]), r["record_type"], r["payload_bytes"], r["payload_digest"],
                page(r["refers_to"])) for r in rows]
        assert sorted(got, key=repr) == expected(pages)
        stored = {bytes(r["payload"]).decode() for r in rows if r["record_type"] == "response"}
        assert stored == {h or "" for _, _, h in pages}
        assert "http://e.example/%0D%0AWARC-Type:%20request" in {r["target_uri"] for r in rows}


def test_archives_are_plain_gzip(spark, tmp_path):
    write_archives(spark.createDataFrame([("http://a.example/", 1, 0, "text")], PAGES), str(tmp_path / "a"))
    [archive] = (tmp_path / "a").glob("*.warc.gz")
    text = gzip.decompress(archive.read_bytes())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"text\r\n\r\n")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_damage_costs_only_the_damaged_record():
    def member(i):
        return gzip.compress(b"WARC/1.1\r\nn: %d\r\n\r\n" % i + random.Random(i).randbytes(3000))

    good, other = [member(i) for i in range(4)], gzip.compress(b"not a record")
    damaged = good[1][:1500] + b"\0" * 20 + good[1][1520:]
    data = good[0] + damaged + other + b"\x1f\x8b\x08junk" + good[2] + good[3][:-9]
    found = [r.split(b"\r\n")[1] for _, r in records_between(io.BufferedReader(io.BytesIO(data)), 0, len(data))]
    assert found == [b"n: 0", b"n: 2"]
