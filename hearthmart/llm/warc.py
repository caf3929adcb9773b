"""Derive a metadata record and a plain-text record from each response in a WARC archive.

Both reference the response by record id, and the metadata record links to the text record via WARC-Concurrent-To.
Record ids are derived deterministically from the source record, so task retries and reruns write identical bytes.
Records are converted within their partitions, with no shuffle.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmart.llm import warc_format
from hearthmart.llm.markup import Page, parse_attributes
from hearthmart.llm.rows import iter_batch_slices
from hearthmart.llm.warc_format import RECORD_END, Message, is_digest_mismatch, digest

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri block_digest source_payload_digest problem".split()
_DERIVED_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_COLUMNS, pa.string()), "record": pa.binary()}
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_GZIP_MAGIC = b"\x1f\x8b"


def _extract_text_and_metadata(
    response: Message, payload: bytes
) -> tuple[str | None, dict | None]:
    """Extract the plain text of a text payload and, for HTML, its title, meta tags and links."""
    media_type = (
        (response.get("content-type") or "text/html").partition(";")[0].strip().lower()
    )
    if media_type not in ("text/html", "application/xhtml+xml"):
        return (
            warc_format.decode_payload(response, payload)
            if media_type == "text/plain"
            else None
        ), None
    page = Page(warc_format.decode_payload(response, payload))
    html_metadata = {
        "title": page.title,
        "metas": [parse_attributes(meta) for meta in page.metas],
        "links": [
            {"url": parse_attributes(link).get("href"), "text": text}
            for link, text in page.links
        ],
    }
    return (
        "\n".join([node.text for node in page.root.walk() if node.text]),
        html_metadata,
    )


def _build_derived_record(
    source: Message,
    digests: dict[str, str],
    warc_type: str,
    text: str,
    concurrent_to: str | None = None,
) -> dict:
    block = text.encode(errors="replace")
    refers_to = source.get("warc-record-id")
    uri = source.get("warc-target-uri")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {digests["block"]} {warc_type}').urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.get("warc-date"),
        "WARC-Target-URI": uri,
        "WARC-Refers-To": refers_to,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Block-Digest": digests["block"],
        "WARC-Source-Payload-Digest": digests["payload"],
        "WARC-Block-Digest": digest(block),
        "Content-Type": _CONTENT_TYPES[warc_type],
    }
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": uri,
        "block_digest": headers["WARC-Block-Digest"],
        "source_payload_digest": digests["payload"],
        "record": warc_format.format_record(headers, block),
    }


def _derive_from_response(raw: bytes) -> list[dict]:
    try:
        source, is_complete = warc_format.parse_record(raw)
    except ValueError:
        return [{"problem": "not_a_record"}]
    if (source.get("warc-type") or "").lower() != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = Message(source.body) if is_http else source
    payload = warc_format.extract_payload(response)
    block_digest = source.get("warc-block-digest")
    payload_digest = source.get("warc-payload-digest")
    # Crawlers compute the payload digest either before or after decoding the transfer encoding, so accept both.
    has_digest_mismatch = is_digest_mismatch(block_digest, source.body) or (
        is_digest_mismatch(payload_digest, payload)
        and is_digest_mismatch(payload_digest, response.body)
    )
    problem = (
        "truncated"
        if not is_complete
        else "digest_mismatch" if has_digest_mismatch else None
    )
    try:
        text, html_metadata = _extract_text_and_metadata(response, payload)
    except ValueError:
        text, html_metadata, problem = None, None, problem or "undecodable"
    digests = {
        "block": block_digest or digest(source.body),
        "payload": payload_digest or digest(payload),
    }
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": (
            {"status_line": response.first_line, "headers": response.fields}
            if is_http
            else None
        ),
        "digests": digests,
        "payload_length": len(payload),
        "html": html_metadata,
        "problem": problem,
    }
    conversions = (
        []
        if text is None
        else [_build_derived_record(source, digests, "conversion", text)]
    )
    concurrent_to = conversions[0]["record_id"] if conversions else None
    metadata_record = _build_derived_record(
        source, digests, "metadata", json.dumps(metadata), concurrent_to
    )
    return [row | {"problem": problem} for row in (metadata_record, *conversions)]


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a `metadata` record, plus a `conversion` record for text, from each response in binary column `record`.

    Each output row holds the serialized `record` along with `warc_type`, `record_id`, `refers_to`, `target_uri`,
    `block_digest`, `source_payload_digest` and `problem`. The metadata is JSON containing all of the source's WARC
    and HTTP headers in order, its declared digests (computed if missing), title, meta tags and links.

    Damaged responses are converted on a best-effort basis, with `problem` set to `truncated`, `digest_mismatch`
    or `undecodable`. A null, empty or unparseable record produces one row with only `problem` set, to
    `not_a_record`. Non-response records are skipped. Empty pages produce empty text, records are not
    deduplicated, there is no length limit, and other input columns are ignored.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            rows = [
                row
                for raw in batch["record"].to_pylist()
                for row in _derive_from_response(raw or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_RECORD_SCHEMA)

    return records.selectExpr("binary(record) AS record").mapInArrow(
        convert_batches, from_arrow_schema(_DERIVED_RECORD_SCHEMA)
    )


def _iter_file_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    try:
        yield from warc_format.split_records(
            gzip.GzipFile(fileobj=stream) if content[:2] == _GZIP_MAGIC else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as (`path`, `record`) rows. A gzip error ends a file with a null record.

    Each task holds one raw file in memory at a time and decompresses it record by record.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in batched(_iter_file_records(content.as_py()), 256):
                    paths = pa.repeat(file_path, len(records))
                    yield pa.record_batch(
                        {"path": paths, "record": pa.array(records, pa.binary())}
                    )

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(split_archives, "path string, record binary")


def write_records(records: DataFrame, path: str) -> None:
    """Write each non-null `record` to gzipped WARC files in a new directory, partitioned by `warc_type`."""
    strip_terminator_sql = (
        f"string(substring(record, 1, length(record) - {len(RECORD_END)})) AS value"
    )
    lines = records.where("record IS NOT NULL").selectExpr(
        "warc_type", strip_terminator_sql
    )
    lines.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )
