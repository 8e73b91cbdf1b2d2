import base64
import hashlib
import uuid
from collections import Counter

from landfall.llm.warc import archived_records, decode_record, encode_record, read_warc, write_warc
from tests.llm.rows import odd_documents


def archive(spark, scratch, rows, **options):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, html string, url string, digest string")
    manifest = write_warc(pages, f"file://{scratch}/{uuid.uuid4().hex}", **options)
    return manifest, read_warc(spark, manifest).collect()


def by_hand(rows, least=0):
    order = lambda page: (page is not None, page or 0)
    first = {}
    for page, html, _ in rows:
        if len((html or "").encode()) >= least:
            first[html or ""] = min(first.get(html or "", (2,)), order(page))
    found = Counter()
    for page, html, url in rows:
        body = (html or "").encode()
        revisit = len(body) >= least and first[html or ""] != order(page)
        found[page, url, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if revisit else "response",
              (first[html or ""][1] if first[html or ""][0] else None) if revisit else None, None if revisit else body] += 1
    return found


def as_read(rows):
    return Counter((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in rows)


def test_archives_read_back_whole(spark, scratch):
    rows = [(page, text, source) for page, text, source in odd_documents()]
    rows += [(1000 + k, "<p>the same page</p>", "https://a.example/\r\n%0A") for k in range(50)]
    manifest, found = archive(spark, scratch, rows)
    assert as_read(found) == by_hand(rows)
    assert manifest.agg({"n_records": "sum"}).first()[0] == len(rows)


def test_small_payloads_are_never_revisits(spark, scratch):
    rows = [(1, "short", None), (2, "short", None), (3, "a longer payload", None), (4, "a longer payload", None)]
    assert as_read(archive(spark, scratch, rows, min_revisit_bytes=10)[1]) == by_hand(rows, 10)


def test_every_record_is_a_frame_of_its_own_behind_the_dictionary(spark, scratch):
    manifest, _ = archive(spark, scratch, [(k, f"<p>page {k}</p>", "u") for k in range(20)])
    for row in manifest.collect():
        with open(row.path.removeprefix("file://"), "rb") as file:
            assert file.read(4) == bytes.fromhex("5d2a4d18")
        records = list(archived_records(row.path))
        assert len(records) == row.n_records and all(r.startswith(b"WARC/1.1\r\n") for r in records)


def test_empty_table(spark, scratch):
    assert archive(spark, scratch, [])[1] == []


def test_damaged_payload_is_noticed():
    record = encode_record(1, "u", b"payload", None, False, "1970-01-01T00:00:00Z")
    try:
        decode_record(record.replace(b"payload\r\n\r\n", b"daolyap\r\n\r\n"))
    except ValueError as error:
        assert "digest" in str(error)
    else:
        raise AssertionError("read a damaged payload")


def test_addresses_stand_in_the_archive_as_they_are_and_records_have_ids_of_their_own():
    from landfall.llm.warc import decode_record, encode_record

    records = []
    for url in ("https://a.example/x%20y", "https://a.example/%0A\nb", None):
        for date in ("2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"):
            records.append(encode_record(1, url, b"text" + str(url).encode(), None, False, date))
            assert decode_record(records[-1])["url"] == url
    assert b"WARC-Target-URI: https://a.example/x%20y\r\n" in records[0]
    ids = [r.split(b"WARC-Record-ID: ")[1].split(b"\r\n")[0] for r in records]
    assert len(set(ids)) == len(ids)
    revisit = encode_record(2, "u", b"textNone", 1, True, "2024-01-01T00:00:00Z")
    assert b"WARC-Refers-To: " + ids[4] in revisit
