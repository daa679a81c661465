"""Tests for WARC round trips and audits of deliberately corrupted replicas. All pages are synthetic."""

import gzip
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import warc
from demandlake.llm.fixity import (
    TreeShape,
    audit_replicas,
    find_mismatched_nodes,
    build_file_merkle_trees,
    build_merkle_trees,
)
from tests.llm.corpus import prose, collect_sorted_tuples, with_conflicting_columns

TIMESTAMP = "2024-01-01T00:00:00Z"
PAGE_SCHEMA = "page_id long, url string, html string"
TREE_SHAPE = TreeShape(range_bytes=1000, fan_out=4, height=4)


def record(page_id: int, text: str | None = None) -> bytes:
    return warc.build_resource_record(
        page_id,
        f"http://site.test/{page_id}",
        (text or prose(page_id, 30)).encode(),
        TIMESTAMP,
    )


RECORDS = [record(page_id) for page_id in range(100)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
ARCHIVE = b"".join(RECORDS)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def trees_of(spark, rows):
    archives = spark.createDataFrame(
        rows, "archive string, replica string, content binary"
    )
    return build_merkle_trees(with_conflicting_columns(archives), TREE_SHAPE)


@settings(max_examples=200, deadline=None)
@given(st.booleans(), st.floats(0, 1, exclude_max=True))
def test_bit_flip_corrupts_at_most_one_record(compressed, relative_offset):
    members = [
        gzip.compress(member, mtime=0) if compressed else member
        for member in RECORDS[:4]
    ]
    content = b"".join(members)
    records = list(
        warc.split_records(flip_bit(content, int(relative_offset * len(content))))
    )
    assert [rec.length for rec in records] == list(map(len, members))
    assert sum(rec.is_sound() for rec in records) >= 3


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    nested_record = record(7).decode()
    rows = [
        (1, "http://a.test/é\r\nX: y", nested_record),
        (None, None, None),
        (2, "", ""),
        (3, "u", prose(3, 300_000)),
    ]
    rows += [(4, "http://a.test/", "<p>é</p>")] * 2
    archives = warc.pack_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).coalesce(2),
        TIMESTAMP,
        500,
    )
    replica_dirs = {name: str(tmp_path / name) for name in ("here", "there")}
    n_files, _ = (
        warc.write_archives(archives, replica_dir)
        for replica_dir in replica_dirs.values()
    )

    with pytest.raises(FileExistsError):
        warc.write_archives(archives, replica_dirs["here"])
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in sorted((tmp_path / "here").iterdir())
    )
    records = list(warc.split_records(decompressed))
    expected_uris = [
        "http://a.test/%C3%A9%0D%0AX:%20y",
        *(url or "about:blank" for _, url, _ in rows[1:]),
    ]
    actual = [(rec.fields["warc-target-uri"], rec.block.decode()) for rec in records]
    assert sorted(actual) == sorted(
        zip(expected_uris, (html or "" for *_, html in rows))
    )
    audit = audit_replicas(
        build_merkle_trees(warc.read_replicas(spark, replica_dirs)), list(replica_dirs)
    )
    assert (
        n_files > 2
        and collect_sorted_tuples(audit, "status") == [("intact",)] * 2 * n_files
    )


def test_audit_locates_each_corruption_type(spark):
    tampered_record = record(5, prose(5, 30)[::-1])
    replicas_by_archive = {
        "clean": (ARCHIVE, ARCHIVE, ARCHIVE),
        "empty": (b"", b"", b""),
        "bit rot": (
            flip_bit(ARCHIVE, OFFSETS[41] - 9),
            ARCHIVE,
            flip_bit(ARCHIVE, OFFSETS[70]),
        ),
        "rot outvotes": (*[flip_bit(ARCHIVE, OFFSETS[3] - 9)] * 2, ARCHIVE),
        "rot everywhere": [flip_bit(ARCHIVE, OFFSETS[3] - 9)] * 3,
        "forged": (ARCHIVE.replace(RECORDS[5], tampered_record), ARCHIVE, ARCHIVE),
        "cut short": (ARCHIVE, ARCHIVE[: OFFSETS[98] + 50], ARCHIVE),
        "record lost": (ARCHIVE, ARCHIVE, ARCHIVE.replace(RECORDS[97], b"")),
        None: (RECORDS[5], tampered_record, None),
    }
    rows = [
        (name, replica, content)
        for name, contents in replicas_by_archive.items()
        for replica, content in zip("abc", contents)
    ]
    rows += [
        ("clean", "a", ARCHIVE),
        ("clean", "stranger", b"?"),
        ("clean", None, b"?"),
    ]
    audit = audit_replicas(
        with_conflicting_columns(trees_of(spark, rows)), ["a", "b", "c"], TREE_SHAPE
    )
    expected = [
        *(
            (name, replica, "intact", 0, None)
            for name in ("clean", "empty")
            for replica in "abc"
        ),
        ("bit rot", "a", "corrupt", OFFSETS[40], "b"),
        ("bit rot", "c", "corrupt", OFFSETS[70], "a"),
        *(("rot outvotes", replica, "corrupt", OFFSETS[2], "c") for replica in "ab"),
        *(
            ("rot everywhere", replica, "corrupt", OFFSETS[2], None)
            for replica in "abc"
        ),
        ("forged", "a", "altered", OFFSETS[5], "b"),
        ("cut short", "b", "corrupt", OFFSETS[98], "a"),
        ("cut short", "b", "missing", OFFSETS[99], "a"),
        ("record lost", "c", "missing", OFFSETS[97], "a"),
        ("record lost", "c", "moved", OFFSETS[98], "a"),
        ("record lost", "c", "moved", OFFSETS[99], "a"),
        ("", "b", "altered", 0, "a"),
        ("", "c", "missing", 0, "a"),
    ]
    assert collect_sorted_tuples(
        audit, "archive", "replica", "status", "offset", "repair_from"
    ) == sorted(expected, key=repr)


def test_traverses_only_the_mismatched_branch(spark):
    trees = trees_of(
        spark, [("x", "a", ARCHIVE), ("x", "b", flip_bit(ARCHIVE, OFFSETS[41] - 9))]
    )
    for level in find_mismatched_nodes(trees, 2, TREE_SHAPE):
        match_flags = [row.agreed for row in level.collect()]
        assert match_flags.count(False) == 1 and len(match_flags) <= TREE_SHAPE.fan_out


@pytest.mark.parametrize("shape", [TreeShape(500, 4, 3), TreeShape(height=1)])
def test_split_and_whole_file_hashing_produce_identical_trees(spark, tmp_path, shape):
    small_archive = b"".join(RECORDS[:9])
    contents = {
        "plain é 100%.warc": small_archive,
        "zipped.warc.gz": flip_bit(
            b"".join(gzip.compress(member, mtime=0) for member in RECORDS[:12]), 2100
        ),
        "archived archive.warc": RECORDS[20]
        + record(21, small_archive.decode())
        + RECORDS[22],
        "long record.warc": RECORDS[0] + record(1, prose(1, 900)) + RECORDS[2],
        "zeroed.warc": small_archive[:2300] + bytes(2500) + small_archive[4800:],
        "no records.warc": bytes(2500),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = warc.read_replicas(spark, {"a": str(tmp_path)})
    trees_from_splits = build_file_merkle_trees(
        with_conflicting_columns(files.union(files).drop("content")),
        shape,
        split_bytes=2000,
    )
    assert collect_sorted_tuples(trees_from_splits) == collect_sorted_tuples(
        build_merkle_trees(files, shape)
    )


def test_raises_if_file_is_truncated_after_listing(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(RECORDS[0])
    schema = "replica string, archive string, path string, length long"
    listing_df = spark.createDataFrame(
        [(None, None, f"file:{tmp_path}/a.warc", 9999), ("a", "b", None, None)], schema
    )
    assert build_file_merkle_trees(listing_df.where("path IS NULL")).collect() == []
    with pytest.raises(Exception, match="has shrunk"):
        build_file_merkle_trees(listing_df)


def test_empty_input_returns_no_rows_and_duplicate_replicas_raise(spark):
    assert (
        warc.pack_archives(spark.createDataFrame([], PAGE_SCHEMA), TIMESTAMP).collect()
        == []
    )
    assert audit_replicas(trees_of(spark, []), ["a", "b"], TREE_SHAPE).collect() == []
    with pytest.raises(ValueError):
        audit_replicas(trees_of(spark, []), ["a", "a"], TREE_SHAPE)


def test_archives_are_independent_of_input_partitioning(spark):
    rows = [
        (n % 150 or None, f"https://example.com/{n}", f"<p>{n}</p>" * 40)
        for n in range(200)
    ]
    pages = spark.createDataFrame(rows + rows[:5], PAGE_SCHEMA)
    first, second = (
        collect_sorted_tuples(warc.pack_archives(input_df, TIMESTAMP, 2000))
        for input_df in (pages, pages.repartition(3))
    )
    assert first == second and len({name[:11] for name, _ in first}) > 1
    assert (
        sum(len(list(warc.split_records(bytes(content)))) for _, content in first)
        == 205
    )
