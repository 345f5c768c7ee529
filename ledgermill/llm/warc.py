"""Indexed WARC archives that support reading selected records without scanning any archive.

    <folder>/archives/part-*.warc.gz
    <folder>/index/*.parquet           file, offset, length, URL and digest of each record

The folder may be on any file system that both Spark and ``pyarrow.fs`` can reach from executors.
The index is the source of truth for its contents. Spark commits the index, and each task attempt
writes its own archives, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.llm.spreading import (
    salted_join,
    get_shuffle_partitions,
    with_group_totals,
)
from ledgermill.llm.texts import utf8_bytes
from ledgermill.llm.warc_format import pack_record, unpack_record
from ledgermill.session import materialize, temporary_scratch

INDEX_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, digest string,
    payload_bytes bigint, file string, offset bigint, length bigint
"""
_RECORD_SCHEMA = """
    request string, page_id bigint, url string, record_type string, original_id string,
    payload binary
"""
_LOCATION_COLUMNS = ("file", "offset", "length")
_ROW_BATCH_SIZE = 256


def _resolve_archive_folder(folder: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(folder)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), f"{uri.path if uri.scheme else folder}/archives"
    scheme = "s3" if uri.scheme == "s3a" else uri.scheme
    return fs.FileSystem.from_uri(f"{scheme}://{uri.netloc}{uri.path}/archives")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a lookup."""
    hex_digest = md5(concat_ws(":", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and record type. Deduplication groups only the digests."""
    payloads = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
        F.length(utf8_bytes("html")).alias("payload_bytes"),
        sha2(utf8_bytes("html"), 256).alias("digest"),
    )
    dedup_candidates = payloads.where(
        f"payload_bytes >= {min_revisit_bytes} AND page_id IS NOT NULL"
    )
    digests = materialize(dedup_candidates.select("page_id", "digest"))
    duplicates = with_group_totals(
        digests,
        "digest",
        "page_id",
        "first < last",
        first="min(page_id)",
        last="max(page_id)",
    )
    revisits = duplicates.where("page_id != first").distinct().hint("shuffle_hash")
    is_revisit = col("first").isNotNull()
    return payloads.join(revisits, ["page_id", "digest"], "left").select(
        *payloads.columns,
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("first")).alias("original_id"),
    )


def _write_records(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write a task's pages to archives of about ``file_bytes``, and yield their index rows."""
    filesystem, archive_dir = _resolve_archive_folder(folder)
    for first_page in pages:
        filesystem.create_dir(archive_dir)
        filename = f"part-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with filesystem.open_output_stream(
            f"{archive_dir}/{filename}", None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                length = archive.write(pack_record(page, date))
                yield page | {
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new folder.

    Returns the index. The payload is the full HTML in UTF-8, or empty for null. Among identical
    payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` gets the response, and the
    others get revisit records that refer to it. ``captured_at`` is the record date (default: now).

    Duplicate rows each get a record of the same type. A page with a null ID is always a response.
    Record URLs are percent-encoded, with ``about:blank`` for null; the index keeps the original
    URL. Other columns are not archived. Empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_records(_iter_rows(batches), folder, date, file_bytes)
        while chunk := list(islice(entries, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    with temporary_scratch(spark):
        index = _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of ``folder``, with one row per record. Filter it to select records to read."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group index rows, sorted by file and offset, so that each group needs one range read."""
    group: list[dict] = []
    group_bytes = 0
    for entry in entries:
        gap = (
            max(0, entry["offset"] - group[-1]["offset"] - group[-1]["length"])
            if group
            else 0
        )
        # A record requested twice is read once but unpacked twice, so it counts twice.
        size = max(entry["length"], entry["payload_bytes"])
        if group and (
            entry["file"] != group[-1]["file"]
            or gap > max_gap
            or group_bytes + gap + size > max_read
        ):
            yield group
            group, group_bytes, gap = [], 0, 0
        group.append(entry)
        group_bytes += gap + size
    if group:
        yield group


def _parse_and_verify_record(member: bytes, entry: dict) -> dict:
    fields, payload = unpack_record(member)
    is_intact = fields["warc-type"] == "revisit" or (
        fields["warc-payload-digest"] == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    )
    if fields["warc-record-id"] != entry["record_id"] or not is_intact:
        raise ValueError(
            f"{entry['file']} at {entry['offset']} is not the indexed record"
        )
    return {
        "request": entry["request"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "original_id": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _fetch_records(
    entries: DataFrame, folder: str, max_gap: int, max_read: int
) -> DataFrame:
    """Read the record for each index row, passing its ``request`` column through."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, archive_dir = _resolve_archive_folder(folder)
        for group in coalesce_ranges(_iter_rows(batches), max_gap, max_read):
            start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
            with filesystem.open_input_file(
                f"{archive_dir}/{group[0]['file']}"
            ) as archive:
                data = memoryview(archive.read_at(end - start, start))
            members = (
                data[entry["offset"] - start :][: entry["length"]] for entry in group
            )
            yield pa.RecordBatch.from_pylist(
                list(map(_parse_and_verify_record, members, group)), schema
            )

    # Set the partition count explicitly, as Spark would choose too few based on the index size.
    return (
        entries.select(*_LOCATION_COLUMNS, "payload_bytes", "record_id", "request")
        .repartitionByRange(
            get_shuffle_partitions(entries), "file", "offset", "request"
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def read_pages(
    entries: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 8 << 20
) -> DataFrame:
    """Read the records referenced by ``entries``, a subset of the folder's index.

    Returns ``page_id, url, record_type, refers_to, payload`` as stored in the archives. A revisit
    gets its response's payload and page ID (as ``refers_to``), even if that response was not
    selected. Records at most ``max_gap`` bytes apart are fetched in one read of up to ``max_read``
    bytes; larger records are read individually. A corrupt record fails the job.
    """
    fetch = partial(_fetch_records, folder=folder, max_gap=max_gap, max_read=max_read)
    requests = entries.withColumn("request", lit(""))
    responses = fetch(requests.where("record_type != 'revisit'")).selectExpr(
        "page_id", "url", "record_type", "CAST(NULL AS bigint) AS refers_to", "payload"
    )
    references = fetch(requests.where("record_type = 'revisit'")).selectExpr(
        "original_id AS record_id",
        "to_json(struct(page_id, url, record_type)) AS request",
    )
    response_locations = (
        read_index(entries.sparkSession, folder)
        .where("record_type != 'revisit'")
        .groupBy("record_id")
        .agg(F.min(struct(*_LOCATION_COLUMNS, "payload_bytes")).alias("place"))
        .select("record_id", "place.*")
    )
    resolved_references = salted_join(
        materialize(references), response_locations, "record_id", spread_by="request"
    )
    revisit = from_json("request", "page_id bigint, url string, record_type string")
    revisits = fetch(resolved_references).select(
        revisit.alias("revisit"), col("page_id").alias("refers_to"), "payload"
    )
    return responses.unionByName(revisits.select("revisit.*", "refers_to", "payload"))
