"""Read and write WARC archives, with support for segmented records."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm import warc_format
from blotter.operators.joins import lookup_join
from blotter.workspace import checkpoint

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024

_HEADER_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_id string, "
    "stated_digest string, is_http boolean"
)
_SEGMENT_SCHEMA = f"origin_id string, segment_no bigint, total_length bigint, block binary, {_HEADER_SCHEMA}"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_id string, "
    "payload binary, payload_digest string, problem string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    archive_bytes: int = 64 << 20,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to gzipped WARCs in a new directory.

    The payload is the UTF-8 html (empty if null), transfer-encoded in chunks of ``chunk_bytes``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the rest as revisit records. Responses over ``segment_bytes`` are
    split into continuation records, which may span archives, so the total block size of a file
    never exceeds ``archive_bytes``.

    A null id is omitted from the record and sorts lowest; a null url becomes ``about:blank``. Ties
    on id are broken by record id, and exact duplicate rows produce identical records. Other columns
    are ignored, and empty input produces an empty archive. Files are committed by Spark's built-in
    writer, so task retries do not create duplicates.
    """
    payload_expr = "binary(coalesce(string(html), ''))"
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", f"{payload_expr} AS payload"
    )
    pages = pages.withColumn("content", F.expr("unhex(sha2(payload, 256))"))
    pages = pages.withColumn(
        "record_id", F.expr("md5(to_json(struct(page_id, url, content)))")
    )
    originals = checkpoint(
        pages.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(
            F.expr("max(struct(page_id, record_id)) AS largest"),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
        .selectExpr("content", "largest.record_id AS original_id")
    )

    def serialize_page(page: dict) -> Iterator[dict]:
        for fields, block in _page_to_records(page, segment_bytes, chunk_bytes):
            yield {
                "record": warc_format.format_record(
                    fields | {"WARC-Date": captured_at}, block
                )
            }

    pages_with_originals = lookup_join(pages, originals, ["content"], "left").drop(
        "content"
    )
    # The text writer passes bytes through unchanged and ends each record with the separator.
    _flat_map(pages_with_originals, serialize_page, "record binary").selectExpr(
        "string(record)"
    ).write.options(
        lineSep=warc_format.BLANK_LINE.decode(),
        compression="gzip",
        maxRecordsPerFile=max(1, archive_bytes // segment_bytes),
    ).format(
        "text"
    ).save(
        path
    )


def read_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or gzipped WARC files, each under 2 GB, into one row per response or revisit.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_id``,
    ``payload``, ``payload_digest`` and ``problem``. A record's segments may appear in any order
    across files, and continuation records are deduplicated. Only segments are shuffled.

    Corrupt records are neither dropped nor raised as errors. They have a null payload and a
    ``problem`` of ``truncated``, ``missing_segment``, ``conflicting_segments``, ``wrong_length``,
    ``bad_framing`` or ``wrong_digest``. Revisits also have a null payload; see ``resolve_revisits``.
    """

    def parse_unsegmented_records(file: dict) -> Iterator[dict]:
        return (
            _decode_payload(row)
            for row in _archive_to_rows(file["content"])
            if not row["origin_id"]
        )

    def parse_segments(file: dict) -> Iterator[dict]:
        return (row for row in _archive_to_rows(file["content"]) if row["origin_id"])

    files = spark.read.format("binaryFile").load(list(paths)).select("content")
    reassembled = _reassemble_segments(
        _flat_map(files, parse_segments, _SEGMENT_SCHEMA)
    )
    decoded = _flat_map(
        reassembled, lambda record: [_decode_payload(record)], _RECORD_SCHEMA
    )
    return _flat_map(files, parse_unsegmented_records, _RECORD_SCHEMA).union(decoded)


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its response, whose page id becomes ``refers_to``.

    These columns are null if ``records`` contains no valid matching response.
    """
    records = checkpoint(records)
    referenced_ids = records.selectExpr("refers_to_id AS record_id").dropna().distinct()
    responses = records.where("record_type = 'response' AND problem IS NULL")
    originals = checkpoint(
        lookup_join(responses, checkpoint(referenced_ids), ["record_id"], "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.max(F.struct("page_id", *inherited_cols)).alias("revisited"))
    )
    resolved_cols = {
        name: F.coalesce(name, F.col("revisited")[name]) for name in inherited_cols
    }
    joined = lookup_join(records, originals, ["refers_to_id"], "left")
    resolved_cols["refers_to"] = F.col("revisited.page_id")
    return joined.withColumns(resolved_cols).drop("revisited")


def _flat_map(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func`` to each row and flatten the results into Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for input_row in batch.to_struct_array():
                for row in func(input_row.as_py()):
                    rows.append(row)
                    buffered_bytes += _ROW_BYTES + sum(
                        len(x) for x in row.values() if isinstance(x, bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _page_to_records(
    page: dict, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    record_uuid = uuid.UUID(page["record_id"], version=3)
    target_field = {
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation)
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_uuid.urn}>",
        **target_field,
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}",
        "Content-Type": warc_format.HTTP_CONTENT_TYPE,
        "Page-ID": page["page_id"],
    }
    if page["original_id"] not in (None, page["record_id"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.UUID(page['original_id'], version=3).urn}>",
        }
        yield fields | revisit_fields, warc_format.HTTP_HEAD
        return

    block = warc_format.format_response(page["payload"], chunk_bytes)
    if len(block) <= segment_bytes:
        yield fields, block
        return
    yield fields | {"WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_no, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_uuid, str(segment_no)).urn}>",
            **target_field,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield continuation_fields, block[start:end]


def _archive_to_rows(archive: bytes) -> Iterator[dict]:
    """Yield a row for each page-related or truncated record. Only segments have an ``origin_id``."""
    for fields, block in warc_format.parse_records(archive):
        record_type = fields.get("warc-type")
        record_id = fields.get("warc-record-id")
        if block is None or record_type in ("response", "revisit", "continuation"):
            segment_no = warc_format.parse_int64(fields.get("warc-segment-number"))
            yield {
                "origin_id": (
                    record_id
                    if segment_no == 1
                    else fields.get("warc-segment-origin-id")
                ),
                "segment_no": segment_no,
                "total_length": warc_format.parse_int64(
                    fields.get("warc-segment-total-length")
                ),
                "block": block,
                "page_id": warc_format.parse_int64(fields.get("page-id")),
                "url": fields.get("warc-target-uri"),
                "record_type": record_type,
                "record_id": record_id,
                "refers_to_id": fields.get("warc-refers-to"),
                "stated_digest": fields.get("warc-payload-digest"),
                "is_http": fields.get("content-type", "").startswith(
                    "application/http"
                ),
            }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's ``block``, returning a row per first segment, or one if missing."""
    header_cols = ", ".join(StructType.fromDDL(_HEADER_SCHEMA).names)
    segment_expr = "IF(block IS NULL, NULL, struct(segment_no, string(block) AS bytes))"
    records = segments.groupBy("origin_id").agg(
        F.expr(f"max(IF(segment_no = 1, struct({header_cols}), NULL)) AS head"),
        F.expr("count_if(segment_no = 1) AS copies"),
        F.expr("max(total_length) AS total_length"),
        F.expr(f"sort_array(collect_set({segment_expr})) AS parts"),
    )
    problem_expr = """
        CASE WHEN size(array_distinct(parts.segment_no)) < size(parts) THEN 'conflicting_segments'
             WHEN total_length IS NULL OR parts.segment_no != sequence(1L, size(parts))
                 THEN 'missing_segment'
             WHEN length(block) != total_length THEN 'wrong_length' END"""
    return (
        records.withColumn("block", F.expr("binary(array_join(parts.bytes, ''))"))
        .withColumn("copy_no", F.expr("explode(sequence(1, greatest(copies, 1)))"))
        .selectExpr("head.*", "origin_id", "block", f"{problem_expr} AS problem")
        .withColumn("record_id", F.col("origin_id"))
    )


def _decode_payload(record: dict) -> dict:
    """Add ``payload`` and its digest to a complete record, or set ``problem`` if it is invalid."""
    if record.get("problem"):
        return record
    if (block := record["block"]) is None:
        return record | {"problem": "truncated"}
    if record["record_type"] != "response":
        is_revisit = record["record_type"] == "revisit"
        return record if is_revisit else record | {"problem": "missing_segment"}
    if (
        payload := warc_format.parse_response(block) if record["is_http"] else block
    ) is None:
        return record | {"problem": "bad_framing"}
    digest = warc_format.payload_digest(payload)
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return record | {"problem": "wrong_digest"}
    return record | {"payload": payload, "payload_digest": digest}
