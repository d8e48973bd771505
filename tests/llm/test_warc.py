"""Tests for WARC archive round trips, deterministic output and atomic writes."""

import gzip
import hashlib
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df, sort_nulls_last, generate_text
from tillstream.llm.warc.files import write_file
from tillstream.llm.warc.reader import index_archive, read_archive
from tillstream.llm.warc.writer import ArchiveLayout, write_archive
from tillstream.sources.folders import Folder

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=8_000)

# The URLs are synthetic, and one of them attempts header injection.
PAGES = [
    *(
        (
            page_id,
            f"https://example.com/{page_id * 7 % 100:02d}",
            generate_text(300, page_id),
        )
        for page_id in range(100)
    ),
    *(
        (page_id, "https://example.org/hot", "é" * 500)
        for page_id in (110, 112, 111, None)
    ),
    *((page_id, None, "é" * 499 + "e") for page_id in (120, 121)),
    *[(130, "https://example.net/twice", generate_text(400, 130))] * 2,
    (129, "https://example.net/once", generate_text(400, 130)),
    (140, "", None),
    (
        -141,
        "https://example.net/台灯 x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00🎁",
    ),
    (142, "https://example.net/long", generate_text(150_000, 142)),
    (None, None, None),
]


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(directory.iterdir())
        if file.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    return (
        archive_dir,
        write_archive(
            create_documents_df(spark, PAGES, PAGE_SCHEMA),
            str(archive_dir),
            SMALL_FILE_LAYOUT,
        ).collect(),
    )


def test_pages_round_trip_and_large_duplicates_refer_to_max_page_id(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert [
        row[:5] for row in collect_sorted_rows(index_archive(spark, str(archive[0])))
    ] == sort_nulls_last(expected)


def test_records_are_sorted_across_shards_and_support_random_access(spark, archive):
    files = read_files(archive[0])
    records = read_archive(spark, str(archive[0])).orderBy("file", "offset").collect()
    urls = [
        record.url for record in records if record.url.startswith("https://example.com")
    ]
    assert urls == sorted(urls) and len(urls) == 100
    for record in records:
        member = gzip.decompress(
            files[record.file][record.offset : record.offset + record.length]
        )
        header, _, block = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_files_roll_over_at_size_limit_and_match_manifest(archive):
    archive_dir, manifest = archive
    manifest_files = {entry.file: (entry.bytes, entry.sha256) for entry in manifest}
    assert manifest_files == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in read_files(archive_dir).items()
    }
    assert all(
        entry.bytes <= SMALL_FILE_LAYOUT.file_bytes or entry.records == 1
        for entry in manifest
    )
    assert (
        max(entry.shard for entry in manifest) > 0
        and max(entry.part for entry in manifest) > 0
    )


def test_retry_after_failed_manifest_commit_writes_identical_bytes(
    strained_spark, archive, tmp_path
):
    def crash(*args) -> None:
        raise OSError("planned crash")

    pages_df = create_documents_df(
        strained_spark, PAGES[::-1], PAGE_SCHEMA
    ).repartition(5)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planned crash"
    ):
        patch.setattr(Folder, "adopt", crash)
        write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    assert not (tmp_path / "manifest").exists()
    write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    assert read_files(tmp_path) == read_files(archive[0])


def test_committed_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(create_documents_df(spark, [], PAGE_SCHEMA), str(archive[0]))


def test_file_with_different_content_is_not_overwritten(tmp_path):
    (tmp_path / "pages.warc.gz").write_bytes(b"older")
    with pytest.raises(FileExistsError):
        write_file(tmp_path.as_uri(), "pages.warc.gz", b"newer", [])
    assert read_files(tmp_path) == {"pages.warc.gz": b"older"}


def test_failed_task_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError):
        write_file(
            tmp_path.as_uri(),
            "pages.warc.gz",
            b"",
            (bytes(1 // divisor) for divisor in (1, 0)),
        )
    assert read_files(tmp_path) == {}


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-9], lambda data: data[:-30] + bytes(30), lambda data: b""],
)
def test_corrupt_file_raises_on_read(spark, tmp_path, damage):
    (entry,) = write_archive(
        create_documents_df(spark, PAGES[:2], PAGE_SCHEMA), str(tmp_path)
    ).collect()
    (tmp_path / entry.file).write_bytes(damage((tmp_path / entry.file).read_bytes()))
    with pytest.raises(Exception, match="cut off|damaged|the manifest lists 2"):
        read_archive(spark, str(tmp_path)).collect()
