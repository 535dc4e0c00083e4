"""Write pages to indexed WARC 1.1 archives, and read selected records back using the index.

Each record is a separate gzip member, which allows random access. The index is a Parquet table of each record's
file, offset, length, URL and payload digest. Readers filter the index like any other table; the selected byte
ranges are sorted, nearby ranges are coalesced, and each resulting range is fetched with a single read.
Archives written by an external crawler are indexed in a single scan.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.operators.joins import bitmap_filtered_join
from quayside.session import checkpoint, releasing_checkpoints
from quayside.sources.files import (
    resolve_arrow_filesystem,
    extract_file_name,
    list_files,
)
from quayside.sources.tables import as_schema

INDEX_SCHEMA = "page_id BIGINT, url STRING, digest STRING, record_type STRING, file STRING, offset BIGINT, length BIGINT"
RECORD_SCHEMA = "page_id BIGINT, url STRING, digest STRING, record_type STRING, refers_to BIGINT, payload BINARY"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_SEPARATOR = b"\r\n\r\n"
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_SCAN_CHUNK_BYTES = 1 << 14


@releasing_checkpoints()
def write_warc(
    pages_df: DataFrame,
    warc_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Archive each ``(page_id, url, html)`` in ``warc_dir``, a new directory on shared storage; return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a
    response record, and the others as revisit records with no payload. Rows tied on that id are all responses,
    and null ids sort last. Null html becomes an empty payload. The index stores URLs unchanged; records store
    them percent-encoded, or ``about:blank`` if missing. Other columns are ignored, and empty input produces an
    empty index.

    Archives are written atomically and named by content hash, so task retries are idempotent.
    """
    spark = pages_df.sparkSession
    fs, archive_dir = resolve_arrow_filesystem(spark, f"{warc_dir}/archives")
    fs.create_dir(archive_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(as_schema(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            (
                page,
                zlib.compress(
                    _serialize_record(page, warc_date), compression_level, _GZIP_WBITS
                ),
            )
            for page in _iter_rows(batches)
        )
        for first_member in members:
            entries = _write_archive(
                fs, archive_dir, chain([first_member], members), archive_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    _mark_revisits(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{warc_dir}/index")
    return read_index(spark, warc_dir)


def index_warc(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Write and return an index of the externally produced archives in ``<warc_dir>/archives``.

    Each archive is streamed record by record in its own task and must have one gzip member per record; truncated
    files and other formats fail the job. All record types are indexed, with nulls for missing headers. Digests
    other than SHA-256 keep their algorithm prefix. An empty archive produces no index entries.
    """
    fs, archive_dir = resolve_arrow_filesystem(spark, f"{warc_dir}/archives")
    schema = to_arrow_schema(as_schema(INDEX_SCHEMA))

    def iter_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_row in _iter_rows(batches):
            with fs.open_input_stream(
                f"{archive_dir}/{file_row['file']}", None, buffer_size=1 << 22
            ) as archive:
                for offset, length, record in _iter_gzip_members(archive):
                    yield {
                        **_parse_record(record),
                        **file_row,
                        "offset": offset,
                        "length": length,
                        "payload": None,
                    }

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_index_entries(batches)
        while entry_batch := list(islice(entries, 4096)):
            yield pa.RecordBatch.from_pylist(entry_batch, schema)

    files_df = list_files(spark, f"{warc_dir}/archives").select(
        extract_file_name(F.col("file")).alias("file")
    )
    files_df = files_df.repartitionByRange(max(files_df.count(), 1), "file")
    files_df.mapInArrow(index_partition, INDEX_SCHEMA).write.parquet(
        f"{warc_dir}/index"
    )
    return read_index(spark, warc_dir)


def read_index(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the index of the archives under ``warc_dir``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{warc_dir}/index")


def read_records(
    index_df: DataFrame,
    warc_dir: str,
    max_gap: int = 1 << 16,
    read_bytes: int = 1 << 22,
) -> DataFrame:
    """Read the record for each row of ``index_df``, returning rows of ``RECORD_SCHEMA``.

    Ranges at most ``max_gap`` bytes apart are coalesced into reads of up to ``read_bytes``; a larger record is read
    on its own. Revisits have a null payload, and ``refers_to`` identifies the page that stores it. A corrupt record
    fails the read. Rows with a null file, offset or length are skipped; duplicate rows return duplicate records.
    """
    fs, archive_dir = resolve_arrow_filesystem(
        index_df.sparkSession, f"{warc_dir}/archives"
    )
    schema = to_arrow_schema(as_schema(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_ranges(_iter_rows(batches), max_gap, read_bytes):
            start, last_entry = entries[0]["offset"], entries[-1]
            with fs.open_input_file(f"{archive_dir}/{last_entry['file']}") as archive:
                data = memoryview(
                    archive.read_at(
                        last_entry["offset"] + last_entry["length"] - start, start
                    )
                )
            members = (
                data[entry["offset"] - start :][: entry["length"]] for entry in entries
            )
            yield pa.RecordBatch.from_pylist(
                [
                    _parse_record(zlib.decompress(member, _GZIP_WBITS))
                    for member in members
                ],
                schema,
            )

    # Index rows are small but expensive to process; an explicit partition count stops Spark from coalescing them.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_df = (
        index_df.select("file", "offset", "length")
        .dropna()
        .repartitionByRange(num_partitions, "file", "offset")
    )
    return ranges_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, read_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries that can be fetched in a single read. Entries must be sorted by file and offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[-1]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, its digest and, for revisits, the ``original`` page it duplicates."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    by_digest = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = (
        by_digest.agg(first_page.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    joined_df = bitmap_filtered_join(
        hashed_df, checkpoint(duplicates_df), "digest", "left"
    )
    is_original = F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return joined_df.withColumn("original", F.when(~is_original, F.col("original")))


def _iter_rows(
    batches: Iterator[pa.RecordBatch], slice_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, slice_size):
            yield from batch.slice(start, slice_size).to_pylist()


def _write_archive(
    fs: FileSystem,
    archive_dir: str,
    members: Iterator[tuple[dict, bytes]],
    target_bytes: int,
) -> list[dict]:
    """Write ``members`` to one archive until it reaches ``target_bytes``, and return its index entries."""
    temp_path = f"{archive_dir}/.{uuid4().hex}.part"
    entries = []
    content_hash = sha256()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page, member in members:
            entry = {column: page[column] for column in ("page_id", "url", "digest")}
            entries.append(
                {
                    **entry,
                    "record_type": _get_record_type(page),
                    "offset": archive.tell(),
                    "length": len(member),
                }
            )
            archive.write(member)
            content_hash.update(member)
            if archive.tell() >= target_bytes:
                break
    file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{archive_dir}/{file_name}")
    return [{**entry, "file": file_name} for entry in entries]


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_SCAN_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        content = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := archive.read(_SCAN_CHUNK_BYTES)):
                raise ValueError(
                    f"An archive breaks off in the record at byte {offset}"
                )
            length += len(chunk)
            content.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(content)
        offset += length - len(buffer)


def _get_record_type(page: dict) -> str:
    return "revisit" if page["original"] else "response"


def _serialize_record(page: dict, warc_date: str) -> bytes:
    def encode_uri(target_page: dict) -> str:
        return quote(target_page["url"] or "about:blank", _URI_SAFE_CHARS)

    def build_record_id(target_page: dict) -> str:
        return "<{}>".format(
            uuid5(
                NAMESPACE_URL,
                f"{target_page['page_id']} {target_page['url']} {page['digest']} {warc_date}",
            ).urn
        )

    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": _get_record_type(page),
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _HEADER_SEPARATOR.join(["\r\n".join(lines).encode(), block, b""])


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_HEADER_SEPARATOR)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:] != _HEADER_SEPARATOR:
        raise ValueError("A gzip member does not hold one whole WARC record")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_SEPARATOR)[2]

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("page-id"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "digest": headers.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        "record_type": headers["warc-type"],
        "refers_to": get_int_header("refers-to-page-id"),
        "payload": None if headers["warc-type"] == "revisit" else payload,
    }
