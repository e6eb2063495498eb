"""Tests for archive integrity checks, using synthetic pages and deliberately injected corruption."""

import gzip
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.llm.fixity import MerkleForest, build_merkle_forest, locate_corruption
from starloom.llm.warc import scan_archive, write_archive
from tests.llm.plain import generate_text, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = "2025-01-01T00:00:00Z"
PAGES = [
    (page_id, f"https://site.example/{page_id}", generate_text(page_id, 900))
    for page_id in range(150)
]
PAGES += [
    (None, None, None),
    (150, "a b\r\n", ""),
    (151, "é", "\r\n\r\nWARC/1.1\r\n😀"),
    PAGES[0],
]
PAGES += [(152, "long", generate_text(152, 200_000))]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list[tuple]]:
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    index_df = write_archive(
        with_conflicting_columns(create_dataframe(spark, SCHEMA, PAGES)),
        str(archive_dir),
        CAPTURED_AT,
        400_000,
    )
    return archive_dir, collect_sorted_rows(index_df)


def replicas(archive_dir: Path, target_dir: Path, names: str) -> dict[str, str]:
    return {
        name: str(shutil.copytree(archive_dir, target_dir / name)) for name in names
    }


def test_every_page_can_be_read_back_from_its_offset(spark, archive):
    archive_dir, index = archive
    bodies = []
    for file, offset, length, _ in index:
        record = gzip.decompress(
            (archive_dir / file).read_bytes()[offset : offset + length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b": %d" % (len(body) - 4)
        )
        bodies.append(body[:-4].decode())
    assert sorted(bodies) == sorted(html or "" for _, _, html in PAGES)
    scanned_rows = collect_sorted_rows(
        scan_archive(spark, str(archive_dir)), "file", "offset", "length", "sound"
    )
    assert scanned_rows == [(*row[:3], True) for row in index]
    with pytest.raises(FileExistsError):
        write_archive(
            create_dataframe(spark, SCHEMA, PAGES), str(archive_dir), CAPTURED_AT
        )


def test_locates_each_fault_type_and_identifies_faulty_replica(
    spark, archive, tmp_path
):
    archive_dir, index = archive
    replica_paths = replicas(archive_dir, tmp_path, "abc")
    files = sorted({row[0] for row in index})
    corrupted, altered, truncated, deleted = (
        [row for row in index if row[0] == file] for file in files[:4]
    )

    def replace_bytes(
        replica: str, file: str, start: int, end: int | None, replacement: bytes
    ) -> None:
        content = bytearray((archive_dir / file).read_bytes())
        content[start:end] = replacement
        (tmp_path / replica / file).write_bytes(content)

    replace_bytes("a", files[0], corrupted[3][1] + 40, corrupted[3][1] + 44, b"rot!")
    replace_bytes(
        "b", files[1], altered[-1][1], None, gzip.compress(b"WARC/1.1\r\n\r\nforged")
    )
    replace_bytes("c", files[2], truncated[-2][1] + 30, None, b"")
    (tmp_path / "a" / files[3]).unlink()

    forest = build_merkle_forest(spark, replica_paths)
    assert len({root for _, root in collect_sorted_rows(forest.roots())}) == 3
    assert collect_sorted_rows(
        locate_corruption(forest), "replica", "file", "offset", "fault", "repair_from"
    ) == [
        ("a", *corrupted[3][:2], "corrupt", ["b", "c"]),
        *(("a", *row[:2], "missing", ["b", "c"]) for row in deleted),
        ("b", *altered[-1][:2], "altered", ["a", "c"]),
        ("c", *truncated[-2][:2], "corrupt", ["a", "b"]),
        ("c", *truncated[-1][:2], "missing", ["a", "b"]),
    ]

    # Make one file's record digests differ under matching parent nodes, which traversal should skip.
    *node_dfs, records_df = (level.filter("replica != 'c'") for level in forest.levels)
    mismatched_digest = F.when(
        F.col("file") == files[2], F.col("replica").cast("binary")
    )
    records_df = records_df.withColumn(
        "digest", F.coalesce(mismatched_digest, "digest")
    )
    disputed_df = locate_corruption(MerkleForest("ab", [*node_dfs, records_df])).filter(
        "fault = 'disputed'"
    )
    assert collect_sorted_rows(disputed_df, "replica", "file", "offset") == [
        (r, *altered[-1][:2]) for r in "ab"
    ]


def test_identical_replicas_have_same_merkle_root(spark, archive, tmp_path):
    forest = build_merkle_forest(spark, replicas(archive[0], tmp_path, "ab"))
    (_, root_a), (_, root_b) = collect_sorted_rows(forest.roots())
    assert root_a == root_b and locate_corruption(forest).isEmpty()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(
        create_dataframe(spark, SCHEMA, []), str(tmp_path), CAPTURED_AT
    ).isEmpty()
    assert locate_corruption(
        build_merkle_forest(spark, dict.fromkeys("ab", str(tmp_path)))
    ).isEmpty()
