"""Derive metadata and plain-text records from the response records of a web archive.

Each response produces a ``metadata`` record and, if it is HTML or text, a ``conversion`` record.
Both reference it in ``WARC-Refers-To`` and copy its target URI, date and digests. The metadata is
JSON containing all of the response's WARC and HTTP headers in order, the digest verification
results, the page's title and links, and the id of the conversion record.

Ids are derived deterministically from the response, so a retried task writes the same bytes. No
shuffle is required.
"""

import json
import uuid
import zlib
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from grantmill.llm import warc_format
from grantmill.llm.html_text import Page, parse_page
from grantmill.llm.runtime import map_partitions, map_slices
from grantmill.llm.warc_format import RECORD_END, Message

_RECORDS_PER_BATCH = 256


class DerivedRecord(NamedTuple):
    """An output row of ``derive_records``: the serialized ``record`` and its metadata."""

    record_type: str
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive ``DerivedRecord`` rows from a ``record`` column of complete WARC records.

    Non-response records produce no rows. A null, empty or truncated record, or a response without
    an id, produces one ``unreadable`` row with the raw bytes. Digest mismatches and payloads that
    cannot be decompressed are reported in ``problem``. Duplicate records produce duplicate rows.
    Only the columns in ``keep`` are passed through, and any that share a name with a
    ``DerivedRecord`` field are overwritten.
    """
    passthrough_df = records.select(
        *(name for name in keep if name not in DerivedRecord._fields)
    )

    def derive_batch(batch):
        derived = [
            _derive_from_record(record) for record in batch["record"].to_pylist()
        ]
        source_indices = np.repeat(
            np.arange(len(batch)), [len(rows) for rows in derived]
        )
        rows = [row for record_rows in derived for row in record_rows]
        columns = [[row[i] for row in rows] for i in range(len(DerivedRecord._fields))]
        return [
            *(column.take(source_indices) for column in batch.columns[:-1]),
            *columns,
        ]

    derived_fields = [
        *(f"{name} string" for name in DerivedRecord._fields[:-1]),
        "record binary",
    ]
    schema = ", ".join(filter(None, [passthrough_df.schema.toDDL(), *derived_fields]))
    input_df = records.select(*passthrough_df.columns, col("record").cast("binary"))
    return map_slices(input_df, derive_batch, schema, column="record")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into (file, record) rows.

    A task holds one raw file in memory, which Spark limits to 2 GB, and decompresses it
    incrementally. A corrupt file fails the job with an error that includes its path.
    """

    def split_files(batches):
        for file in (row for batch in batches for row in batch.to_pylist()):
            records = warc_format.split_records(file["content"])
            try:
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield [[file["path"]] * len(chunk), chunk]
            except (ValueError, OSError, EOFError, zlib.error) as error:
                raise ValueError(f"{file['path']} is damaged: {error}") from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(files, split_files, "file string, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the complete records in ``record`` to a new directory, one WARC file per partition."""
    without_terminator = expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    lines = records.filter(col("record").isNotNull()).select(without_terminator)
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def _derive_from_record(data: bytes | None) -> list[DerivedRecord]:
    try:
        source = warc_format.parse_record(data or b"")
    except ValueError as error:
        return [DerivedRecord("unreadable", problem=str(error), record=data)]
    if source.get("WARC-Type") != "response":
        return []
    if not (source_id := source.get("WARC-Record-ID")):
        return [
            DerivedRecord("unreadable", problem="the response has no id", record=data)
        ]

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    digests = {
        "block": _verify_or_compute_digest(
            source.get("WARC-Block-Digest"), source.body
        ),
        "payload": _verify_or_compute_digest(
            source.get("WARC-Payload-Digest"), warc_format.extract_payload(response)
        ),
    }
    problems = [
        f"the {part} digest is wrong"
        for part, d in digests.items()
        if d["holds"] is False
    ]
    try:
        page = _extract_page(response) if is_http else None
    except ValueError as error:
        page, problems = None, [*problems, str(error)]

    http = {"status_line": response.first_line, "fields": response.fields}
    metadata = {
        "warc": {"version": source.first_line, "fields": source.fields},
        "http": http if is_http else None,
        "digests": digests,
        "page": page and {"title": page.title, "links": page.links},
        "conversion_id": page and _record_id("conversion", source_id),
        "problems": problems,
    }
    contents = [
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False))
    ]
    if page:
        contents.append(("conversion", "text/plain; charset=utf-8", page.text))
    return [
        _build_derived_record(source, digests, "; ".join(problems) or None, *content)
        for content in contents
    ]


def _verify_or_compute_digest(declared_digest: str | None, data: bytes) -> dict:
    """Return the declared digest and whether it matches, or compute one if it is missing."""
    is_valid = warc_format.digest_matches(declared_digest, data)
    return {"value": declared_digest or warc_format.digest(data), "holds": is_valid}


def _extract_page(response: Message) -> Page | None:
    media_type = (
        (response.get("Content-Type") or "text/html").partition(";")[0].strip().lower()
    )
    if media_type in ("text/html", "application/xhtml+xml"):
        return parse_page(warc_format.decode_payload(response))
    if media_type == "text/plain":
        return Page(warc_format.decode_payload(response), None, [])
    return None


def _record_id(record_type: str, source_id: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"


def _build_derived_record(
    source: Message,
    digests: dict,
    problem: str | None,
    record_type: str,
    media_type: str,
    text: str,
) -> DerivedRecord:
    source_id = source.get("WARC-Record-ID")
    target_uri = source.get("WARC-Target-URI")
    block = text.encode(errors="replace")
    record_id = _record_id(record_type, source_id)
    block_digest = warc_format.digest(block)
    payload_digest = digests["payload"]["value"]
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", source.get("WARC-Date")),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", source_id),
        ("WARC-Source-Block-Digest", digests["block"]["value"]),
        ("WARC-Source-Payload-Digest", payload_digest),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", media_type),
    ]
    record = warc_format.format_record(fields, block)
    return DerivedRecord(
        record_type,
        record_id,
        source_id,
        target_uri,
        payload_digest,
        block_digest,
        problem,
        record,
    )
