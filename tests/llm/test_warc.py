"""Test WARC round trips and error reporting for synthetically corrupted archives."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest

from tests.llm.samples import write_source, prose, table
from tests.support import assert_same_rows
from topcut.llm import warc
from topcut.llm.warc_format import serialize_record, serialize_segments, decode_chunked

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_duplicate_payloads_use_max_id_as_response_on_edge_cases(spark, tmp_path):
    long_html = prose(0, 40_000, "aé霧")
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    cases = [
        ((1, "http://a.example/x y\r\nWARC-Type: evil", long_html), 3),
        ((3, None, long_html), None),
        ((None, "http://b.example/é", long_html), 3),
        ((4, "http://a.example", None), 5),
        ((5, "", ""), None),
        *[((6, "http://a.example", warc_like_html), None)] * 2,
        *[((7, "http://a.example", long_html + "!"), None)] * 2,
    ]

    def make_expected_row(page, refers_to):
        payload = (page[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page[0],
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
            None,
        )

    index = warc.warc_round_trip(
        spark, write_source(tmp_path, "pages", [page for page, _ in cases])
    )
    assert_same_rows(
        index.drop("url", "segmented"), [make_expected_row(*case) for case in cases]
    )


def test_duplicate_segmented_rows_do_not_skew_reassembly(spark, tmp_path):
    html, num_partitions = prose(0, 100), 3
    pages = table(
        spark, "pages", [*[(2, "http://a.example", html)] * 300, (1, None, html)]
    )
    warc.write_archives(
        pages.repartition(num_partitions), str(tmp_path / "out"), segment_bytes=200
    )
    records = warc.read_archives(spark, str(tmp_path / "out"))
    assert_same_rows(
        warc.build_capture_index(records)
        .groupBy("page_id", "payload_bytes", "refers_to")
        .count(),
        [(2, len(html), None, 300), (1, len(html), 2, 1)],
    )
    record_id_counts = Counter(
        record.fields["warc-record-id"] for record in records.collect()
    )
    assert max(record_id_counts.values()) == num_partitions


def test_reassembles_payloads_from_segments_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 1)
    monkeypatch.setattr(warc, "BUNDLES_PER_ARCHIVE", 7)
    pages = [(n, "http://a.example", prose(n, 10 * n, "aé")) for n in range(12)]
    sizes = {"segment_bytes": 101, "chunk_bytes": 33}
    warc.write_archives(table(spark, "pages", pages), str(tmp_path / "out"), **sizes)
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(archives) > 10
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in archives
    )
    records = warc.read_archives(spark, str(tmp_path / "out"))
    payloads = records.selectExpr("int(fields['page-id'])", "string(payload)")
    assert_same_rows(payloads, [(n, html) for n, _, html in pages])


def test_reader_orders_and_validates_segments_and_reports_corruption(spark, tmp_path):
    def make_segments(
        name, body=b"5;note\r\nhello\r\n0\r\nTrailer: x\r\n\r\n", **extra_fields
    ):
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": name,
            "WARC-Date": "2024-01-01T00:00:00Z",
            "WARC-Target-URI": name,
            "Content-Type": "application/http; msgtype=response",
        }
        return list(
            serialize_segments(fields | extra_fields, CHUNKED_HTTP_HEADER + body, 7)
        )

    records = [
        *make_segments("whole"),
        make_segments("whole")[3],
        *make_segments("gap")[:2],
        *make_segments("gap")[3:],
        *make_segments("no start")[1:],
        *make_segments("no end")[:-1],
        *(
            segment.replace(b"Total-Length: ", b"Total-Length: 1")
            for segment in make_segments("length")
        ),
        *make_segments("framing", b"9\r\nshort\r\n"),
        *make_segments("digest", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
    ]
    random.Random(0).shuffle(records)
    resource = serialize_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "fol\r\n\tded"}, b"as is"
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "zipped.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(resource) + gzip.compress(resource)[:40]
    )

    parsed_records = warc.read_archives(spark, str(tmp_path))
    assert_same_rows(
        parsed_records.selectExpr(
            "fields['warc-target-uri']", "string(payload)", "left(problem, 15)"
        ),
        [
            ("whole", "hello", None),
            ("fol ded", "as is", None),
            *(
                (name, None, "missing segment")
                for name in ("gap", "no start", "no end")
            ),
            ("length", None, "segments differ"),
            ("framing", None, "broken chunked "),
            ("digest", None, "payload differs"),
            (None, None, "damaged archive"),
        ],
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunked_framing(body):
    with pytest.raises(ValueError, match="framing"):
        decode_chunked(body)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        warc.warc_round_trip(spark, write_source(tmp_path, "pages", [])).collect() == []
    )
