"""Test WARC I/O and the lineage of derived records. All pages and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from grantmill.llm.html_text import parse_page
from grantmill.llm.warc import derive_records, read_warc, write_warc
from grantmill.llm.warc_format import format_record, parse_record
from tests.compare import rows_of

SAMPLE_HTML = """<!DOCTYPE html><title>Café &amp; co</title><style>p{}</style><script>x = "</p>"</script>
<!-- <p>hidden --><P class="a>b">One <b>bo</b>ld
 line<br>1 < 2 <a id=x href='/a?b&amp;c'>link</a>"""
EXPECTED_TEXT = "Café & co\nOne bold line\n1 < 2 link"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name: str, body: bytes, http: str = "Content-Type: text/html", **overrides
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{name}>",
        "Date": "2020-02-02T00:00:00Z",
        "Target-URI": f"http://example.org/{name}",
        "Block-Digest": sha1(block),
    }
    warc_headers = [
        (f"WARC-{key}", value) for key, value in (fields | overrides).items()
    ]
    return format_record(warc_headers, block)


def make_archive_df(spark, *records):
    df = spark.createDataFrame(list(enumerate(records)), "number int, record binary")
    return df.selectExpr("*", "'x' AS record_type", "'x' AS problem")


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    http_headers = "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
    source = make_response_record(
        "a",
        SAMPLE_HTML.encode(),
        http_headers,
        **{"Payload-Digest": sha1(SAMPLE_HTML.encode())},
    )
    rows = derive_records(make_archive_df(spark, source)).collect()
    original, metadata, conversion = map(
        parse_record, [source, *(row.record for row in rows)]
    )
    for derived in (metadata, conversion):
        assert (
            derived.get("WARC-Refers-To")
            == "<urn:test:a>"
            != derived.get("WARC-Record-ID")
        )
        assert derived.get("WARC-Block-Digest") == sha1(derived.body)
        assert derived.get("WARC-Source-Payload-Digest") == sha1(SAMPLE_HTML.encode())
        assert derived.get("WARC-Date") == original.get("WARC-Date")
    metadata_json = json.loads(metadata.body)
    assert conversion.body.decode() == EXPECTED_TEXT
    assert metadata_json["warc"]["fields"] == [list(field) for field in original.fields]
    assert metadata_json["http"]["fields"][1:] == [["Vary", "a"], ["Vary", "b, c"]]
    assert metadata_json["page"] == {"title": "Café & co", "links": ["/a?b&c"]}
    assert metadata_json["conversion_id"] == conversion.get("WARC-Record-ID")
    assert [digest["holds"] for digest in metadata_json["digests"].values()] == [
        True,
        True,
    ]


def test_decodes_chunked_encoding_gzip_and_charsets(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode("latin-1"))
    chunks = compressed[:9], compressed[9:], b""
    chunked_body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
    http_headers = (
        "content-type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\n"
    )
    records = [
        make_response_record(
            "a", chunked_body, http_headers + "Transfer-Encoding: chunked"
        ),
        make_response_record(
            "b", f'<meta charset="cp1252">{SAMPLE_HTML}'.encode("cp1252")
        ),
        make_response_record(
            "c", EXPECTED_TEXT.encode(), "Content-Type: text/plain; charset=unheard-of"
        ),
    ]
    rows = (
        derive_records(make_archive_df(spark, *records))
        .filter("record_type = 'conversion'")
        .collect()
    )
    assert [parse_record(row.record).body.decode() for row in rows] == [
        EXPECTED_TEXT
    ] * 3


def test_reports_malformed_records_without_failing_job(spark):
    empty_record = make_response_record("empty", b"")
    records = [
        None,
        b"",
        empty_record[:-9],
        make_response_record("a", b"", **{"Record-ID": None}),
    ]
    records += [
        make_response_record("b", b"", Type="request"),
        make_response_record("c", b"x", "Content-Type: image/png"),
    ]
    records += [
        make_response_record("d", b"x", "Content-Encoding: gzip"),
        empty_record,
        empty_record,
    ]
    records += [
        make_response_record("e", b"<p>x" * 500_000, **{"Block-Digest": sha1(b"other")})
    ]
    derived_df = derive_records(
        make_archive_df(spark, *records), keep=["number", "problem"]
    )
    actual = rows_of(
        derived_df.selectExpr("number", "record_type", "problem IS NOT NULL")
    )
    assert actual == [
        *((number, "unreadable", True) for number in range(4)),
        (5, "metadata", False),
        (6, "metadata", True),
        *(
            (n, record_type, n == 9)
            for n in (7, 8, 9)
            for record_type in ("conversion", "metadata")
        ),
    ]
    assert (
        derived_df.filter("number IN (7, 8)").select("record").distinct().count() == 2
    )
    assert derive_records(make_archive_df(spark)).collect() == []


def test_files_round_trip_byte_for_byte(spark, tmp_path):
    records = [
        make_response_record("a", bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        make_response_record("b", b""),
    ]
    for compression in ("gzip", "none"):
        write_warc(
            make_archive_df(spark, *records), str(tmp_path / compression), compression
        )
    (tmp_path / "members").write_bytes(b"".join(map(gzip.compress, records)))
    for name in ("gzip", "none", "members"):
        assert rows_of(read_warc(spark, str(tmp_path / name)), "record") == [
            (r,) for r in records
        ]
    (tmp_path / "broken").write_bytes(records[0] + b"junk\r\n\r\n")
    with pytest.raises(Exception, match="broken is damaged"):
        read_warc(spark, str(tmp_path / "broken")).collect()


def test_decompression_error_includes_file_name(spark, tmp_path):
    (tmp_path / "garbled").write_bytes(
        gzip.compress(make_response_record("a", b""))[:10] + b"\xff" * 50
    )
    with pytest.raises(Exception, match="garbled is damaged"):
        read_warc(spark, str(tmp_path / "garbled")).collect()


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<p "', "<!--", "<script>", "<title>", ' "x"', "9"]
)
def test_parses_pathological_html_in_linear_time(junk):
    assert parse_page(f"start<br>&#{junk * 50_000}<a {junk * 50_000}").text.startswith(
        "start"
    )
