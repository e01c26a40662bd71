import hashlib
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from hearthbook.llm import warc
from hearthbook.sources.files import Location
from tests.llm.support import with_conflicting_columns
from tests.support import frame, settings, get_shuffle_row_counts, values

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


@pytest.fixture
def archive(spark, tmp_path):
    def write_pages(pages):
        location = Location(spark, str(tmp_path / "archives"))
        warc.write_archives(
            warc.pages_to_captures(
                with_conflicting_columns(
                    frame(spark, PAGES_SCHEMA, pages), "payload", "digest"
                )
            ),
            location,
        )
        return location

    return write_pages


def read_resolved_archives(location):
    return warc.resolve_revisits(warc.read_archives(location))


def iter_gzip_members(location):
    for file in Path(location.path).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_deduplicates_large_payloads_keeping_highest_page_id_as_response(archive):
    pages = [
        (page_id, f"http://example.org/{page_id}", LARGE if page_id % 2 else SMALL)
        for page_id in range(60)
    ]
    location = archive(pages)
    assert values(
        read_resolved_archives(location),
        "page_id",
        "url",
        "string(payload)",
        "payload_digest",
        "refers_to",
    ) == [
        (
            page_id,
            url,
            html,
            hashlib.sha1(html.encode()).hexdigest(),
            59 if page_id % 2 and page_id < 59 else None,
        )
        for page_id, url, html in pages
    ]
    records = [member.decode() for member in iter_gzip_members(location)]
    assert len(records) == 60 and all(
        re.fullmatch(r"(?s)WARC/1\.1\r\n.*\r\n\r\n", record) for record in records
    )
    (original,) = [record for record in records if LARGE in record]
    assert (
        re.findall("WARC-Refers-To: (.*)", "".join(records))
        == re.findall("WARC-Record-ID: (.*)", original) * 29
    )


def test_archives_can_be_rewritten_with_different_dedup_threshold(
    spark, tmp_path, archive
):
    target = Location(spark, str(tmp_path / "again"))
    source = archive(
        [(1, None, LARGE), (2, None, LARGE), (3, None, "a"), (4, None, "a")]
    )
    warc.write_archives(read_resolved_archives(source), target, min_bytes=1)
    assert values(
        read_resolved_archives(target), "page_id", "payload_bytes", "refers_to"
    ) == [
        (1, 1000, 2),
        (2, 1000, None),
        (3, 1, 4),
        (4, 1, None),
    ]


def test_handles_edge_case_pages(archive):
    # The line breaks and the embedded WARC record are synthetic inputs meant to trip up the parser.
    nested_record = "HTTP/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    pages = [
        (None, "", LARGE),
        (1, "a\r\nb: é", None),
        (2, None, nested_record),
        (3, "u", LARGE),
        (3, "u", LARGE),
    ]
    pages += [(4, "u", LARGE), (4, "v", LARGE), (5, "u", "x" * 2**24)]
    assert values(
        read_resolved_archives(archive(pages)),
        "page_id",
        "url",
        "payload_bytes",
        "record_type",
    ) == [
        (None, None, 1000, "response"),
        (1, "a%0D%0Ab:%20%C3%A9", 0, "response"),
        (2, None, len(nested_record), "response"),
        *[(3, "u", 1000, "revisit")] * 2,
        (4, "u", 1000, "response"),
        (4, "v", 1000, "response"),
        (5, "u", 2**24, "response"),
    ]


def test_shuffles_only_revisit_payloads(spark):
    payload_expr = "binary(repeat(string(IF(id % 100 = 0, -1, id)), 1000)) AS payload"
    captures_df = spark.range(5000).selectExpr(
        "id AS page_id", "NULL AS url", payload_expr
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        marked_df = warc._mark_duplicate_payloads(captures_df, 1000)
        assert max(get_shuffle_row_counts(marked_df)) <= 55
    assert values(marked_df, "count(*)", "count(original)") == [(5000, 49)]


def test_streams_large_files_with_default_spark_file_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 10_000)
    payloads = [(n, random.Random(n).randbytes(10**n)) for n in range(6)]
    location = Location(spark, f"{tmp_path}/a b")
    captures_df = (
        frame(spark, "page_id long, payload binary", payloads)
        .selectExpr("*", "NULL AS url")
        .repartition(6)
    )
    warc.write_archives(captures_df, location, named=False)
    assert values(warc.read_archives(location), "page_id", "payload") == payloads


def test_empty_table_produces_empty_archive(archive):
    assert read_resolved_archives(archive([])).collect() == []


def test_keeps_unresolved_external_revisit_and_raises_on_truncated_file(
    spark, tmp_path
):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:" + b"A" * 32
    )
    (tmp_path / "a.warc").write_bytes(
        warcinfo + revisit + b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    location = Location(spark, str(tmp_path))
    assert values(
        read_resolved_archives(location), "payload_digest", "payload_bytes"
    ) == [("0" * 40, None)]
    (tmp_path / "b.warc").write_bytes(warcinfo[:-5])
    with pytest.raises(PythonException, match="cut-off"):
        read_resolved_archives(location)


def test_splits_large_partition_into_size_limited_archives(spark, tmp_path):
    payloads = [(n, random.Random(n).randbytes(300)) for n in range(400)]
    captures_df = (
        frame(spark, "page_id long, payload binary", payloads)
        .selectExpr("*", "NULL AS url")
        .coalesce(1)
    )
    location = Location(spark, str(tmp_path / "bounded"))
    warc.write_archives(captures_df, location, archive_bytes=64_000)
    sizes = [path.stat().st_size for path in (tmp_path / "bounded").glob("*.warc.gz")]
    assert len(sizes) > 3 and 32_000 < max(sizes) <= 64_000
    assert values(warc.read_archives(location), "page_id", "payload") == payloads
