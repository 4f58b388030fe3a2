import hashlib

from cardledger.llm.warc_bundles import fetch, read_bundles, write_bundles

PAGES = "page_id long, url string, html string, refers_to string"


def test_round_trip_with_revisits(spark, folder):
    big = "é" * 600
    rows = [(1, "http://a", big, ""), (5, None, big, ""), (3, "http://b\r\nX: y", big, ""), (2, "u", "small", ""), (4, "u", "small", ""),
            (6, "u", None, ""), (7, "u", "", ""), (None, "u", big, ""), (8, "u", "a\r\n\r\nWARC/1.1\r\n", "")]
    catalogue = write_bundles(spark.createDataFrame(rows, PAGES), folder, frame_bytes=1500)
    got = {r["page_id"]: r for r in read_bundles(catalogue).collect()}
    assert len(got) == len(rows) == catalogue.count()
    for page, _, html, _ in rows:
        raw, r = (html or "").encode(), got[page]
        other = 5 if page in (1, 3) else None
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(raw), hashlib.sha1(raw).hexdigest(), other)
        assert (r["record_type"], r["payload"]) == (("revisit", None) if other else ("response", raw))
    fields, block = fetch(catalogue, 2)[0]
    assert fields["WARC-Record-ID"] == "<urn:page:2>" and block.endswith(b"small")


def test_empty_table(spark, folder):
    assert read_bundles(write_bundles(spark.createDataFrame([], PAGES), folder)).count() == 0
