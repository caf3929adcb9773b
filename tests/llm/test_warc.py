"""Tests that verify derived WARC records with an independent parser. Archives and their corruption are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter

from hearthmart.llm.warc import derive_records, read_records, write_records
from tests.llm.support import with_clashing_columns
from tests.support import make_dataframe, collect_rows

PAGE = '<title>Caf&eacute;</title><meta name="author" content="Nobody"><p>Ünï <a href="/a?x=1&amp;y">one</a><p>two'


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(record_id, body, *http_headers, kind="response", payload=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://example.org/{record_id}\r\nX-Note: folded\r\n\tline\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body if payload is None else payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_and_verify(record):
    """Return a record's header fields and content block after verifying its version, length and digest."""
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest.removesuffix(b"\r\n\r\n")
    assert version == "WARC/1.1"
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return fields, block


def derive(spark, records):
    return derive_records(
        with_clashing_columns(
            make_dataframe(spark, "record binary", [(record,) for record in records])
        )
    )


def test_derived_records_preserve_source_id_headers_and_digests(spark):
    source = response(
        1, PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    records = {
        kind: parse_and_verify(record)
        for kind, record in collect_rows(derive(spark, [source]), "warc_type", "record")
    }
    (text_fields, text), (metadata_fields, metadata_json) = (
        records["conversion"],
        records["metadata"],
    )
    assert text.decode() == "Ünï one\ntwo"
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == text_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    metadata = json.loads(metadata_json)
    source_fields = dict(metadata["warc"]["headers"])
    for fields in (metadata_fields, text_fields):
        assert (fields["WARC-Refers-To"], fields["WARC-Target-URI"]) == (
            "<urn:test:1>",
            "http://example.org/1",
        )
        assert (fields["WARC-Date"], fields["WARC-Source-Payload-Digest"]) == (
            "2025-01-02T03:04:05Z",
            sha1(PAGE.encode()),
        )
        assert fields["WARC-Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
    assert (len(source_fields), source_fields["X-Note"]) == (8, "folded line")
    assert metadata["http"]["headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert metadata["html"] == {
        "title": "Café",
        "metas": [{"name": "author", "content": "Nobody"}],
        "links": [{"url": "/a?x=1&y", "text": "one"}],
    }


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress("<p>é".encode())
    chunked = b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        response(
            1,
            chunked,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            payload=compressed,
        ),
        response(2, b"\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        response(3, b"<meta charset='windows-1252'>\xe9"),
        response(4, "é".encode("utf-16")),
        response(5, "é".encode(), "Content-Type: text/html; charset=unheard-of"),
    ]
    converted = collect_rows(
        derive(spark, records).filter("warc_type = 'conversion'"), "record", "problem"
    )
    assert [
        (parse_and_verify(record)[1].decode(), problem) for record, problem in converted
    ] == [("é", None)] * 5


def test_handles_edge_case_records(spark):
    records = [
        None,
        b"",
        b"WARC/1.0\r\n\r\n",
        response(1, b"", kind="request"),
        response(2, b""),
        response(2, b""),
    ]
    records += [
        response(3, b"\x89PNG", "Content-Type: image/png"),
        response(4, b"cut off here")[:-9],
    ]
    records += [
        response(5, b"before").replace(b"before", b"after!"),
        response(6, b"?", "Content-Encoding: br"),
    ]
    records += [response(7, b"<p>word" * 300_000)]
    actual = collect_rows(
        derive(spark, records), "refers_to", "warc_type", "problem", "record"
    )
    convertible_cases = [
        (2, None),
        (2, None),
        (4, "truncated"),
        (5, "digest_mismatch"),
        (7, None),
    ]
    expected = [
        (f"<urn:test:{n}>", kind, problem)
        for n, problem in convertible_cases
        for kind in ("metadata", "conversion")
    ]
    expected += [
        ("<urn:test:3>", "metadata", None),
        ("<urn:test:6>", "metadata", "undecodable"),
    ]
    assert Counter(row[:3] for row in actual) == Counter(
        expected + [(None, None, "not_a_record")] * 3
    )
    texts = {
        refers_to: parse_and_verify(record)[1]
        for refers_to, kind, _, record in actual
        if kind == "conversion"
    }
    assert (texts["<urn:test:2>"], texts["<urn:test:7>"].count(b"word")) == (
        b"",
        300_000,
    )


def test_archive_read_write_round_trip(spark, tmp_path):
    sources = [
        response(n, f"<p>page {n}\r\n\r\nWARC/1.0 is only text here".encode() * n)
        for n in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(
        sources[0] + b"stray bytes\n" + b"".join(sources[1:3])
    )
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*sources[3:], b"lost" * 99]))[:-20]
    )
    records_df = read_records(spark, f"{tmp_path}/in")
    assert Counter(collect_rows(records_df, "record")) == Counter(
        (record,) for record in [*sources, b"stray bytes\n", None]
    )

    write_records(derive_records(records_df), f"{tmp_path}/out")

    written = collect_rows(read_records(spark, f"{tmp_path}/out"), "record")
    assert len(written) == 12 and sorted(written) == sorted(
        collect_rows(derive(spark, sources), "record")
    )
