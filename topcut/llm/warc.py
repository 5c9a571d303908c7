"""Write web pages to WARC archives and read them back, reassembling segmented records.

Archives contain one gzip member per record. Large records are segmented, and responses use chunked
transfer encoding. On read, the segments of a record are grouped across files, sorted and validated
against the declared total length. Only segments are shuffled.

Pages require ``page_id``, ``url`` and ``html``. Null html becomes an empty payload, a null url is
written as ``about:blank``, and a null id sorts lowest. Long pages are not truncated. Duplicate rows
are preserved on both write and read. Empty input produces no records, and other columns are never
read. Corrupt data never raises: it produces a row with a ``problem`` and a null payload.
"""

import base64
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from topcut.llm import warc_format
from topcut.llm.arrays import iter_rows
from topcut.llm.corpus import null_to_empty, read_table
from topcut.operators.joins import match
from topcut.sources.files import FileSystem
from topcut.sources.scratch import materialize, make_scratch_path

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10

# Records are passed to Spark's writer in bundles. Archive files roll over at about 32 MB.
BUNDLE_BYTES = 1 << 20
BUNDLES_PER_ARCHIVE = 32
BYTES_PER_BATCH = 4 << 20
ROWS_AT_ONCE = 2_000
MAX_CONCURRENT_RENAMES = 32

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

FIELDS_TYPE = pa.map_(pa.string(), pa.string())
SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": FIELDS_TYPE,
        "block": pa.binary(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "fields": FIELDS_TYPE,
        "payload": pa.binary(),
        "digest": pa.string(),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def record(self, page: dict) -> tuple[dict[str, object], bytes]:
        """Build the header fields and content block of a page's response or revisit record."""
        digest = base64.b32encode(page["digest"]).decode()
        fields = {
            "WARC-Type": "revisit" if page["revisits"] else "response",
            "WARC-Record-ID": warc_format.make_record_id(
                page["page_id"], page["url"], digest
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(page["url"] or b"about:blank", punctuation),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["page_id"] is not None:
            fields[PAGE_ID_FIELD] = page["page_id"]
        if original := page["revisits"]:
            fields["WARC-Profile"] = REVISIT_PROFILE
            fields["WARC-Refers-To"] = warc_format.make_record_id(
                *original.values(), digest
            )
            block = HTTP_HEADER + warc_format.CRLF
        else:
            body = warc_format.encode_chunked(page["payload"], self.chunk_bytes)
            block = HTTP_HEADER + b"Transfer-Encoding: chunked\r\n\r\n" + body
        return fields, block

    def records(self, pages: Iterator[dict]) -> Iterator[bytes]:
        """Serialize a partition's pages as WARC records, segmenting large ones.

        Readers group segments by record id, so duplicates of a segmented row get unique ids. Only
        the first occurrence in the partition keeps the id that revisit records refer to.
        """
        partition_id = TaskContext.get().partitionId()
        id_counts = Counter()
        for fields, block in map(self.record, pages):
            if len(block) > self.segment_bytes:
                base_id = fields["WARC-Record-ID"]
                if id_counts[base_id]:
                    fields["WARC-Record-ID"] = warc_format.make_record_id(
                        base_id, partition_id, id_counts[base_id]
                    )
                id_counts[base_id] += 1
            yield from warc_format.serialize_segments(fields, block, self.segment_bytes)

    def bundles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield bundles of concatenated gzip members with the trailing zero byte stripped.

        Each bundle must end in a zero byte, as every gzip member under 16 MB uncompressed does.
        """
        bundle = bytearray()
        for record in self.records(iter_rows(batches)):
            if len(bundle) >= BUNDLE_BYTES and bundle[-1] == 0:
                yield pa.record_batch({"bundle": [bytes(bundle[:-1])]})
                bundle.clear()
            bundle += zlib.compress(record, 1, wbits=31)
        if bundle:
            bundle += zlib.compress(b"", wbits=31) if bundle[-1] else b""
            yield pa.record_batch({"bundle": [bytes(bundle[:-1])]})


def _rename_part_files(spark: SparkSession, path: str) -> None:
    """Rename Spark's ``.txt`` part files to ``.warc.gz`` concurrently."""
    fs = FileSystem(spark, path)
    source_paths = [f"{path}/{name}" for name in fs.names(path)]
    target_paths = [f"{name.removesuffix('.txt')}.warc.gz" for name in source_paths]
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(fs.move, source_paths, target_paths))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write ``pages`` as ``.warc.gz`` files to the directory ``path``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    stored as a response record and the others as revisit records that refer to it.
    """
    url, payload = (null_to_empty(name).cast("binary") for name in ("url", "html"))
    digest = F.unhex(F.sha1(payload)).alias("digest")
    hashed_pages = pages.select(
        "page_id", url.alias("url"), payload.alias("payload"), digest
    )
    page_key = F.struct("page_id", "url")
    duplicate_digests = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.when(F.count("*") > 1, F.max(page_key)).alias("original"))
        .where("original IS NOT NULL")
    )
    writer = _WarcWriter(
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", segment_bytes, chunk_bytes
    )
    bundles = (
        match(hashed_pages, duplicate_digests, ["digest"], "left")
        .select(
            *hashed_pages.columns,
            F.nullif(F.col("original"), page_key).alias("revisits"),
        )
        .mapInArrow(writer.bundles, "bundle binary")
    )
    # Spark's text writer copies bytes unchanged, and its line separator restores each bundle's
    # trailing zero byte. This lets archives use Spark's commit protocol on any file system.
    lines = bundles.select(F.col("bundle").cast("string"))
    lines.write.option("maxRecordsPerFile", BUNDLES_PER_ARCHIVE).text(
        path, "none", lineSep="\0"
    )
    _rename_part_files(pages.sparkSession, path)


def _decode_record(fields: dict[str, str], block: bytes) -> dict:
    """Extract a complete record's payload and digest. Revisits have only their declared digest."""
    algorithm, _, declared = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if fields.get("warc-type") == "revisit":
        return {"fields": fields, "digest": declared or None}
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
    except ValueError as error:
        return {"fields": fields, "problem": str(error)}
    digest = warc_format.compute_digest(payload)
    if algorithm == "SHA1" and len(declared) == len(digest) and declared != digest:
        # Many crawlers hash the raw body, including its transfer encoding.
        if declared != warc_format.compute_digest(
            warc_format.HEADER_END_PATTERN.split(block, 1)[-1]
        ):
            return {"fields": fields, "problem": "payload differs from its digest"}
    return {"fields": fields, "payload": payload, "digest": digest}


def _parse_unsegmented_records(archives: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for archive in iter_rows(archives, 1):
        try:
            for fields, block in warc_format.read_records(archive["content"]):
                if "warc-segment-number" not in fields:
                    yield _decode_record(fields, block)
        except ValueError as error:
            yield {"problem": f"damaged archive {archive['path']}: {error}"}


def _parse_segments(archives: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for archive in iter_rows(archives, 1):
        try:
            for fields, block in warc_format.read_records(archive["content"]):
                if (number := fields.get("warc-segment-number")) is not None:
                    record_id = fields.get("warc-record-id")
                    yield {
                        "origin": fields.get("warc-segment-origin-id", record_id),
                        "number": (
                            int(number)
                            if number.isdecimal() and len(number) < 19
                            else 0
                        ),
                        "fields": fields,
                        "block": block,
                    }
        except ValueError:
            # Corrupt archives are reported by _parse_unsegmented_records.
            continue


def _reassemble_segments(segments: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Reassemble segments sorted by origin and number, yielding one record per first segment."""
    for _, group in groupby(iter_rows(segments), itemgetter("origin")):
        parts, num_copies = {}, 0
        for segment in group:
            parts.setdefault(segment["number"], segment)
            num_copies += segment["number"] == 1
        fields = dict(parts[min(parts)]["fields"])
        total_length = dict(parts[max(parts)]["fields"]).get(
            "warc-segment-total-length"
        )
        block = b"".join(part["block"] for part in parts.values())
        if total_length is None or list(parts) != list(range(1, len(parts) + 1)):
            record = {"fields": fields, "problem": "missing segment"}
        elif total_length.lstrip("0") != str(len(block)).lstrip("0"):
            record = {
                "fields": fields,
                "problem": "segments differ from their total length",
            }
        else:
            record = _decode_record(fields, block)
        for _ in range(max(num_copies, 1)):
            yield record


def _map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
    binary_col: str,
) -> DataFrame:
    """Apply ``func`` per partition, batching its output by row count and ``binary_col`` bytes."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffered_bytes += len(row.get(binary_col, b""))
            if buffered_bytes >= BYTES_PER_BATCH or len(buffer) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``fields``, ``payload``, ``digest`` and ``problem`` of each logical record.

    Field names are lowercased. Archives may be uncompressed or gzipped. A task loads a whole file
    into memory as stored, so each must be under 2 GB. Files are scanned once for unsegmented
    records and once for segments, which is cheaper than persisting or shuffling all payloads.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    segments = _map_partitions(archives, _parse_segments, SEGMENT_SCHEMA, "block")
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    unsegmented = _map_partitions(
        archives, _parse_unsegmented_records, RECORD_SCHEMA, "payload"
    )
    return unsegmented.unionByName(
        _map_partitions(sorted_segments, _reassemble_segments, RECORD_SCHEMA, "payload")
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return one metadata row per response, revisit or corrupt record.

    Revisits are joined to their original response for its payload size and page id.
    """
    fields = F.col("fields")
    captures = materialize(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.col("digest").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("original"),
            fields["warc-target-uri"].alias("url"),
            F.map_contains_key(fields, "warc-segment-number").alias("segmented"),
            "problem",
        ).where("record_type IN ('response', 'revisit') OR problem IS NOT NULL")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        captures.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(F.col("record_id").alias("original"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = captures.where(is_revisit).drop("payload_bytes")
    revisits = match(revisits, originals, ["original"], "left")
    resolved = captures.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved.select(
        *captures.columns[:4], "refers_to", "url", "segmented", "problem"
    )


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the capture index."""
    path = make_scratch_path(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return build_capture_index(read_archives(spark, path))
