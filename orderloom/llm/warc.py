"""Write web pages to WARC archives with payload deduplication, and read archives.

Tasks read and write files directly through any Arrow-supported file system. Each task attempt uses
unique file names, and Spark commits a manifest of the completed files. Readers use the manifest,
so orphaned files from a lost executor are never read.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.frames import CHUNK_BYTES, column, join_lookup
from orderloom.llm.warc_records import (
    encode_record,
    payload_digest,
    read_records,
    split_message,
    target_uri,
    url_key,
)
from orderloom.sources.files import HadoopFolder
from orderloom.sources.workspace import materialize

ARCHIVE_BYTES = 128 << 20
COMPRESSION_LEVEL = 3
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = "name string, records long, bytes long"
_CAPTURES_SCHEMA = """url_key string, timestamp string, page_id long, url string, record_type string,
    record_id string, refers_to_record string, payload_digest string, payload_bytes long,
    path string, offset long, length long"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to a new folder and return its ``list_archives`` result.

    The payload is the full HTML in UTF-8. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID is written as a ``response``, and the others as
    ``revisit`` records that refer to it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank`` and a missing timestamp
    becomes ``UNKNOWN_TIME``. Timestamps without a time zone are treated as UTC. Null IDs sort
    lowest. Ties on ID are broken by timestamp, then URL; exact duplicate rows produce identical
    records. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    target = HadoopFolder(spark, folder)
    if target.has("manifest"):
        raise FileExistsError(f"{folder} holds archives already")
    root = target.full_path()

    payload = F.coalesce(column(html_col).cast("binary"), F.lit(b""))
    capture = F.struct(
        column(id_col).cast("long").alias("id"),
        _warc_date(pages, time_col).alias("date"),
        column(url_col).cast("string").alias("url"),
    )
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = captures.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(
        originals.where(F.col("copies") > 1).drop("copies"), "originals"
    )
    row_bytes = 160 + F.coalesce(F.octet_length("original.url"), F.lit(0))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 100] for batch in batches for i in range(0, len(batch), 100)
        )
        records = (
            _encode_capture(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            filesystem, path = _resolve_uri(f"{root}/archives")
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{name}", None, CHUNK_BYTES
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    n_records, n_bytes = n_records + 1, n_bytes + len(record)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "records": [n_records], "bytes": [n_bytes]}
            )

    with_originals = join_lookup(captures, originals, "content", "left", row_bytes)
    with_originals.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )
    return list_archives(spark, root)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``records`` and ``bytes`` for each archive ``write_archives`` committed."""
    root = HadoopFolder(spark, folder).full_path()
    path = F.concat(F.lit(f"{root}/archives/"), "name").alias("path")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{root}/manifest")
        .select(path, "records", "bytes")
    )


def read_captures(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read one row per response or revisit record from the archive URIs in the ``path`` column.

    Each archive is streamed by a separate task. Rows contain the URL and its sort key, the
    timestamp, the record type, ID and location, and the payload digest. Responses also have the
    payload size and, if ``with_payload`` is set, the ``payload``. A corrupt record or a payload
    digest mismatch fails the job.
    """
    schema = StructType.fromDDL(_CAPTURES_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for capture in _iter_captures(path):
                buffer.append(capture)
                buffered_bytes += capture["length"] + (capture["payload_bytes"] or 0)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    paths = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return paths.mapInArrow(read_partition, schema)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each stored revisit's payload size and payload (if present) from its response.

    Adds ``refers_to``, the response's ``page_id``. Revisits with no matching response keep nulls.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in captures.columns
    ]
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.where(~is_revisit)
    revisits = captures.where(is_revisit).drop(*payload_cols)

    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = join_lookup(
        responses, materialize(referenced_ids, "revisited"), "record_id", "semi", 128
    )
    originals = originals.select("record_id", "page_id", *payload_cols).distinct()
    originals = materialize(
        originals.toDF("refers_to_record", "refers_to", *payload_cols), "responses"
    )
    row_bytes = 128 + F.col("payload_bytes") * int("payload" in payload_cols)
    resolved = join_lookup(revisits, originals, "refers_to_record", "left", row_bytes)
    return responses.unionByName(resolved, allowMissingColumns=True)


def _warc_date(pages: DataFrame, time_col: str | None) -> Column:
    if time_col is None:
        return F.lit(UNKNOWN_TIME)
    timestamp = column(time_col).cast("timestamp_ntz")
    if dict(pages.dtypes)[time_col] == "timestamp":
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        timestamp = F.timestamp_add("SECOND", F.unix_seconds(column(time_col)), epoch)
    iso_timestamp = F.overlay(
        F.substring(timestamp.cast("string"), 1, 19), F.lit("T"), 11
    )
    return F.coalesce(F.concat(iso_timestamp, F.lit("Z")), F.lit(UNKNOWN_TIME))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for an unescaped Hadoop-style URI."""
    return fs.FileSystem.from_uri(quote(uri, ":/@"))


def _record_id(capture: dict, content: bytes) -> str:
    """Build an ID that is stable across task attempts, so revisits can refer to any record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, content + repr(capture).encode()).urn}>"


def _encode_capture(
    capture: dict, payload: bytes, content: bytes, original: dict | None
) -> bytes:
    is_revisit = original not in (None, capture)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, content),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": capture["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(payload)
    if not is_revisit:
        return encode_record(headers, block + payload, COMPRESSION_LEVEL)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, content),
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return encode_record(headers, block, COMPRESSION_LEVEL)


def _iter_captures(uri: str) -> Iterator[dict]:
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        try:
            for offset, length, headers, block in read_records(stream):
                if headers.get("warc-type") in ("response", "revisit"):
                    location = {"path": uri, "offset": offset, "length": length}
                    yield _parse_capture(headers, block) | location
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _parse_capture(headers: dict[str, str], block: bytes) -> dict:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    payload = None
    if headers["warc-type"] == "response":
        payload = split_message(block)[1] if block.startswith(b"HTTP/") else block
        expected_digest = digest
        digest = payload_digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of {headers.get('warc-record-id')} has another digest"
            )
    url = headers.get("warc-target-uri", "").strip("<>")
    return {
        "url_key": url_key(url),
        "timestamp": headers.get("warc-date", UNKNOWN_TIME),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": url,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
