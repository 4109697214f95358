"""Test WARC round trips, deterministic output and interrupted writes, on synthetic pages."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from reviewloom.llm import warc
from reviewloom.llm.warc import WarcSettings
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import generate_text, table, with_clashing_columns

SMALL_FILE_SETTINGS = WarcSettings(file_bytes=4_000, min_shards=3)
DUPLICATE_TEXT = "é" * 500


def pages(spark, rows: list[tuple]):
    return with_clashing_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def make_site_pages() -> list[tuple]:
    rng = random.Random(10)
    return [
        (
            n,
            f"https://a.example/{n}",
            generate_text(rng, 200) if n % 3 else DUPLICATE_TEXT,
        )
        for n in range(60)
    ]


def read_warc_files(directory: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(directory.glob("*.warc.gz"))
    }


@pytest.mark.usefixtures("any_limits")
def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        *make_site_pages(),
        *((200 + n, "u", str(n // 2) * 1_000) for n in range(12)),
        (100, None, None),
        (101, "", ""),
        (102, "https://a.example/a b%20\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0"),
        (103, "about:blank", "😀" * 1_000_000),
        *[(104, "https://a.example/é", "x" * 2_000)] * 2,
        (None, "https://a.example/none", DUPLICATE_TEXT),
    ]
    archive_path = str(tmp_path / "an archive")
    warc.write_warc(pages(spark, rows), archive_path, SMALL_FILE_SETTINGS)
    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    assert_rows(warc.restore_pages(spark, archive_path), expected)
    records = warc.read_warc(spark, archive_path, with_payload=False)
    assert len(set(collect_sorted_rows(records, "record_id"))) == len(rows)
    assert collect_sorted_rows(records.filter("page_id = 104"), "record_type") == [
        ("response",),
        ("revisit",),
    ]


def test_large_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, tmp_path
):
    rows = [
        (1, "u", DUPLICATE_TEXT),
        (9, "v", DUPLICATE_TEXT),
        (5, "w", DUPLICATE_TEXT),
        (2, "u", "x" * 999),
    ]
    rows.append((3, *rows[-1][1:]))
    warc.write_warc(pages(spark, rows), str(tmp_path))
    large_digest, small_digest = (
        hashlib.sha1(rows[n][2].encode()).hexdigest() for n in (0, 3)
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_sorted_rows(warc.read_warc(spark, str(tmp_path)), *columns) == [
        (1, 1_000, large_digest, "revisit", 9),
        (2, 999, small_digest, "response", None),
        (3, 999, small_digest, "response", None),
        (5, 1_000, large_digest, "revisit", 9),
        (9, 1_000, large_digest, "response", None),
    ]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = warc.write_warc(
        pages(spark, make_site_pages()), str(tmp_path / "a"), SMALL_FILE_SETTINGS
    )
    warc.write_warc(
        pages(spark, make_site_pages()[::-1]).repartition(7),
        str(tmp_path / "b"),
        SMALL_FILE_SETTINGS,
    )
    files = read_warc_files(tmp_path / "a")
    entries = manifest.orderBy("file").collect()
    assert files == read_warc_files(tmp_path / "b") and len(files) > 6
    assert {entry.file: entry.sha256 for entry in entries} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert all(entry.bytes == len(files[entry.file]) <= 4_000 for entry in entries)
    id_ranges = [
        range(entry.first_page_id, entry.last_page_id + 1) for entry in entries
    ]
    assert [page_id for id_range in id_ranges for page_id in id_range] == list(
        range(60)
    )

    first_member = zlib.decompressobj(31).decompress(files[entries[0].file])
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Type") == 1
    )
    assert not list((tmp_path / "a").glob("*.open"))


def test_interrupted_write_can_be_retried_but_complete_archive_is_not_overwritten(
    spark, tmp_path
):
    (tmp_path / "part-000000-0000.warc.gz").write_bytes(b"left by a stopped run")
    (tmp_path / "part-000099-0000.warc.gz").write_bytes(b"in no manifest")
    warc.write_warc(pages(spark, make_site_pages()), str(tmp_path), SMALL_FILE_SETTINGS)
    assert warc.read_warc(spark, str(tmp_path)).count() == 60
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, make_site_pages()), str(tmp_path))


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    warc.write_warc(pages(spark, [(1, "u", "original")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    # Intentionally corrupt the archived payload.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"origi", b"margi"))
    )
    with pytest.raises(PythonException, match="wrong digest"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert warc.restore_pages(spark, str(tmp_path)).isEmpty()
