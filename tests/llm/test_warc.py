"""Records derived from archived responses; the pages and headers are made up for the tests."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from geoharmony.llm import warc

RESPONSE = "record_id string, target_uri string, date string, http_headers string, payload_digest string, payload string"
PAGE = (
    "<html><head><title> A &amp; B </title></head><body><script>hidden()</script><h1>Caf&eacute;&nbsp;&#8217;24</h1>"
    "<p>one\n  <b>two</b> &amp;lt; &#x1F600;</p><!-- gone --><a class=x href='/next?a=1'>next</a></body></html>"
)
HEADERS = "HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2"


def derived(spark, rows):
    return warc.derive_records(spark.createDataFrame(rows, RESPONSE))


def test_text_and_metadata_of_a_page(spark):
    rows = {row["warc_type"]: row for row in derived(spark, [("<urn:r:1>", "http://a.example/", "2024-01-01", HEADERS, "sha1:X", PAGE)]).collect()}
    assert rows["conversion"]["block"] == "Café ’24\none two &lt; 😀\nnext"
    about = json.loads(rows["metadata"]["block"])
    assert about["links"] == ["/next?a=1"] and about["payload_bytes"] == len(PAGE.encode())
    assert about["source"] == {"target_uri": "http://a.example/", "date": "2024-01-01", "http_headers": HEADERS, "payload_digest": "sha1:X"}
    assert {row["refers_to"] for row in rows.values()} == {"<urn:r:1>"} and len({row["record_id"] for row in rows.values()}) == 2


def test_written_records_are_read_back(spark):
    made = derived(spark, [("<urn:r:1>", "http://a.example/", "2024-01-01", HEADERS, None, PAGE), ("<urn:r:2>", None, None, None, None, "é\r\n\r\nb")])
    for row in made.withColumn("record", warc.record_bytes()).withColumn("parsed", warc.parse_record(F.col("record"))).collect():
        headers, block = row["parsed"]["headers"], row["block"].encode()
        assert row["parsed"]["block"] == row["block"] and bytes(row["record"]).endswith(b"\r\n\r\n" + block + b"\r\n\r\n")
        assert headers["Content-Length"] == str(len(block)) and headers["WARC-Refers-To"] == row["refers_to"]
        assert headers["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
        if row["refers_to"] == "<urn:r:1>":
            assert headers["Source-Payload-Digest"] == "sha256:" + hashlib.sha256(PAGE.encode()).hexdigest()
            assert json.loads(headers["Source-HTTP-Headers"]) == HEADERS.split("\r\n")
        else:
            assert "Source-HTTP-Headers" not in headers and "WARC-Target-URI" not in headers


def test_odd_responses(spark):
    odd = [(None,) * 6, ("<urn:r:1>", None, None, None, None, ""), ("<urn:r:1>", None, None, None, None, "<p>" * 20000 + "x" * 100000)]
    texts = [row["block"] for row in derived(spark, odd).where("warc_type = 'conversion'").collect()]
    assert sorted(texts) == ["", "", "x" * 100000]
    assert derived(spark, []).count() == 0
