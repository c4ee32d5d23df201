import hashlib
import os
from base64 import b32encode

from pyspark.sql import functions as F

from stratum.llm import web_archive as w

ODD = [(1, "http://www.b.example/x?q#f", "same"), (2, None, "same"), (3, "http://a.example/\r\nX: y", None), (4, "http://a.example/", ""), (5, "HTTPS://u@A.example:8/é\t", "ß\r\n\r\nWARC/1.1\r\n"), (6, "http://www.b.example/x?q", "other"), (6, "http://www.b.example/x?q", "other")]


def want(rows, least=0):
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(first.get(html or "", i), i)
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= least and first[html or ""] != i
        out.append((i, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", first[html or ""] if revisit else None))
    return sorted(out, key=str)


def test_round_trip_and_lookup(spark, scratch):
    pages = spark.createDataFrame(ODD, "page_id long, url string, html string").selectExpr("*", "1 as key", "2 as first")
    for least in (0, 5):
        folder = os.path.join(scratch, str(least))
        captures = w.write_archive(pages, folder, least_bytes=least, file_bytes=600)
        index = w.build_index(captures, folder, block_lines=2)
        records = w.read_captures(index, pages).collect()
        assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records), key=str) == want(ODD, least)
        assert all(r.payload == (dict((i, h or "") for i, _, h in ODD)[r.page_id]) for r in records if r.record_type == "response")
        one = w.read_captures(index, spark.createDataFrame([("http://www.b.example/x?q",), ("http://none.example/",)], "url string")).collect()
        assert sorted(r.page_id for r in one) == [1, 6, 6]


def test_finds_keys_after_one_that_fills_several_blocks(spark, scratch):
    urls = [f"http://a.example/{k:02}{end}" for k in range(20) for end in ["/often"] * 7 + ["/once"]]
    captures = w.write_archive(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "url as html"), scratch)
    index = w.build_index(captures, scratch, block_lines=2)
    once = [(u,) for u in urls if u.endswith("once")]
    assert sorted(r.url for r in w.read_captures(index, spark.createDataFrame(once[::2], "url string")).collect()) == [u for u, in once[::2]]


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = w.build_index(w.write_archive(pages, scratch), scratch)
    assert w.read_captures(index, pages).count() == 0


def test_keys_put_hosts_in_reverse(spark):
    df = spark.createDataFrame([("https://www.Example.com/a?b#c",), (None,)], "url string")
    assert [r[0] for r in df.select(w.url_key(F.col("url"))).collect()] == ["com,example,www)/a?b", "-"]


def test_pages_of_the_table(spark, data_dir):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()]
    assert sorted(map(tuple, w.archived_pages(spark, f"{data_dir}/sf0.001").collect()), key=str) == want(rows)
