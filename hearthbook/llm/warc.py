"""Write web archives (WARC 1.1) with deduplicated payloads, read them back, and resolve their revisit records.

A *capture* is a row with a `page_id`, a `url` and a binary `payload`. Only headers are shuffled by payload digest, so
even a payload shared by a third of all captures costs only a few bytes per capture and does not skew any one task.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.errors import InputError
from hearthbook.llm.arrays import CHUNK_SIZE, chunk_slices
from hearthbook.llm.joins import (
    salted_join,
    releasing_shuffles,
    checkpoint_and_free_shuffles,
    with_group_aggregates,
)
from hearthbook.operators.keyed import bloom_prefilter
from hearthbook.sources.files import Location
from hearthbook.workspace import distribute_package

RECORDS_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
# Spark's writer can only limit files by row count, so file size is capped by writing this many size-bounded rows.
CHUNKS_PER_ARCHIVE = 32
RENAME_THREADS = 32
# Spark loads files up to this size into memory whole. Larger files are streamed by the task itself.
WHOLE_FILE_BYTES = 64 * 2**20


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Convert `pages` (`page_id`, `url`, `html`) to captures with UTF-8 payloads. Null HTML is archived as empty."""
    return pages.select(
        "page_id", "url", F.col("html").cast("string").cast("binary").alias("payload")
    )


def write_archives(
    captures: DataFrame,
    output_dir: Location,
    min_bytes: int = 1000,
    capture_time: datetime | None = None,
    archive_bytes: int = 32 * 2**20,
    named: bool = True,
) -> None:
    """Write one record per capture to compressed archives in a new directory, each record as a separate gzip member.

    Identical payloads of at least `min_bytes` are deduplicated: the capture with the largest `page_id` is written as a
    response and the others as revisits of it. Headers are regenerated: ids, digests, lengths, and the date, taken from
    `capture_time` (default: now). Spark's writer commits the files, so task retries leave no duplicates. Files are
    capped at `archive_bytes` regardless of partition size, which bounds the memory of a reading task. Records are never
    split, so a file can exceed the cap only if it has a record larger than 1/32 of it.

    Spark writes `.txt` files, which are renamed to `.warc.gz` if `named` is set. `read_archives` accepts both, so skip
    the rename unless other tools need it; on an object store it copies every file.

    Null payloads are treated as empty. Captures tied for the largest id are all responses, as are those with a null id.
    Duplicate rows produce duplicate records. A null or empty URL is read back as null, and invalid URL characters are
    percent-encoded. Empty input produces an empty archive. Other columns are ignored.
    """
    spark = captures.sparkSession
    distribute_package(spark)
    date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialize = partial(_serialize_chunks, date, archive_bytes // CHUNKS_PER_ARCHIVE)
    chunks = (
        _mark_duplicate_payloads(captures, min_bytes)
        .mapInArrow(serialize, "pack binary")
        .select(F.col("pack").cast("string"))
    )
    with releasing_shuffles(spark):
        chunks.write.option("maxRecordsPerFile", CHUNKS_PER_ARCHIVE).text(
            output_dir.path, compression="none", lineSep="\0"
        )
    if named:
        stems = [
            name.removesuffix(".txt")
            for name in output_dir.child_names()
            if name.startswith("part-")
        ]
        with ThreadPoolExecutor(RENAME_THREADS) as pool:
            list(
                pool.map(
                    lambda stem: (output_dir / f"{stem}.txt").move_to(
                        output_dir / f"{stem}.warc.gz"
                    ),
                    stems,
                )
            )


def _mark_duplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add payload digests and set `original` on duplicates. A Bloom filter lets most other captures skip the join."""
    payload = F.coalesce("payload", F.lit(b""))
    hashed_captures = captures.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    headers = checkpoint_and_free_shuffles(
        hashed_captures.where(
            f"length(payload) >= {min_bytes} AND page_id IS NOT NULL"
        ).drop("payload")
    )
    with_original = with_group_aggregates(
        headers,
        "digest",
        ["page_id"],
        F.max(F.struct("page_id", "url")).alias("original"),
    )
    revisits = checkpoint_and_free_shuffles(
        with_original.where("page_id < original.page_id").drop("url").distinct()
    )
    candidates, non_candidates = (
        bloom_prefilter(hashed_captures, revisits, ["page_id"], invert)
        for invert in (False, True)
    )
    return candidates.join(revisits, ["page_id", "digest"], "left").unionByName(
        non_candidates, allowMissingColumns=True
    )


def _serialize_chunks(
    date: str, pack_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of gzip members minus the final zero byte, which Spark's writer restores as the line separator."""
    captures = (
        row
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    buffer = bytearray()
    for capture in captures:
        member = _compress_record(_serialize_record(date, **capture))
        if buffer and len(buffer) + len(member) > pack_bytes:
            yield pa.record_batch({"pack": [bytes(buffer[:-1])]})
            buffer.clear()
        buffer += member
    if buffer:
        yield pa.record_batch({"pack": [bytes(buffer[:-1])]})


def _compress_record(record: bytes) -> bytes:
    """Compress a record as a gzip member, ensuring that the output ends in a zero byte.

    A member ends in the most significant byte of its uncompressed length. If that is nonzero (16 MiB and up), an empty
    member is appended.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    block = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _make_record_id(
    date: str, digest: str, page_id: int | None, url: str | None
) -> str:
    """Return a deterministic id, so that a revisit can derive its original's id and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else PLACEHOLDER_URL


def read_archives(input_dir: Location, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of the archives in a directory into a DataFrame with `RECORDS_SCHEMA`.

    A response's digest (hex SHA-1) and size are computed from its payload, which is null if `payloads` is False. A
    revisit has only the digest from its header. Each file is read by one task, and a malformed file fails the job.
    Files over `WHOLE_FILE_BYTES` are streamed record by record, so they must be on a file system that Arrow can open.
    """
    distribute_package(input_dir.spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _read_records(path.as_py(), content.as_py()):
                    rows.append(row if payloads else row | {"payload": None})
                    buffered_bytes += row["payload_bytes"] or 0
                    if buffered_bytes >= CHUNK_SIZE or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = input_dir.spark.read.format("binaryFile").option(
        "pathGlobFilter", "{*.warc,*.warc.gz,part-*.txt}"
    )
    files = reader.load(input_dir.required().path)
    is_small = F.col("length") <= WHOLE_FILE_BYTES
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        parse_batches, RECORDS_SCHEMA
    )


def _read_records(path: str, content: bytes | None) -> Iterator[dict]:
    """Yield a file's records from `content`, or stream them from `path` if `content` is None."""
    with io.BufferedReader(
        io.BytesIO(content) if content is not None else _open_stream(path)
    ) as file:
        yield from _parse_records(
            path, gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
        )


def _open_stream(path: str) -> pa.NativeFile:
    # Arrow expects s3:// rather than Hadoop's s3a:// and s3n:// schemes.
    filesystem, fs_path = fs.FileSystem.from_uri(
        re.sub("^file:|(?<=^s3)[an]", "", path)
    )
    return filesystem.open_input_stream(fs_path, compression=None)


def _parse_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    for line in stream:
        if not line.strip():
            continue
        fields = _fields(stream)
        content_length = fields.get("content-length", "")
        has_valid_header = line.startswith(b"WARC/") and content_length.isdecimal()
        if not has_valid_header or len(block := stream.read(int(content_length))) < int(
            content_length
        ):
            raise InputError(f"{path} has a malformed or cut-off record")
        if fields.get("warc-type") in ("response", "revisit"):
            yield {"archive": path} | _build_record_row(fields, block)


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next empty line. Names are case-insensitive, and values may span multiple lines."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name = line.partition(":")[0].lower()
            value = line.partition(":")[2]
            fields[name] = value.strip()
    return fields


def _build_record_row(fields: dict[str, str], block: bytes) -> dict:
    url = fields.get("warc-target-uri", PLACEHOLDER_URL)
    page_id = fields.get("warc-page-id")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": None if url == PLACEHOLDER_URL else url,
    }
    if fields["warc-type"] == "revisit":
        header_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = (
            base64.b32decode(header_digest, casefold=True).hex()
            if len(header_digest) == 32
            else header_digest.lower()
        )
        return row | {"payload_digest": digest, "payload_bytes": None, "payload": None}
    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on digest, filling in payload and size and adding the response's id as `refers_to`.

    If several responses match, the one with the largest `page_id` is used. Unmatched revisits keep their nulls. The
    result can be passed to `write_archives` as captures to merge several crawls into one with deduplicated payloads.
    """
    records = checkpoint_and_free_shuffles(
        records.select(*StructType.fromDDL(RECORDS_SCHEMA).names)
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    candidate_responses = bloom_prefilter(responses, revisits, ["payload_digest"])
    originals = candidate_responses.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"),
        *[F.first(name).alias(name) for name in ("payload_bytes", "payload")],
    )
    resolved = salted_join(revisits, originals, "payload_digest", ["record_id"])
    return resolved.unionByName(responses, allowMissingColumns=True)
