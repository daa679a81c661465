"""Tests for benchmark matching, using the standard dynamic programming edit distance as a reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import decontamination
from demandlake.llm.decontamination import (
    PieceIndex,
    with_benchmark_matches,
    normalized,
)
from demandlake.llm.myers import ShortPatternMatcher, min_edit_distance
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    text, offsets = np.frombuffer(text, np.uint8), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for position, byte in enumerate(pattern, start=1):
        row = np.concatenate(
            [[position], np.minimum(row[:-1] + (text != byte), row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    chars = list(text)
    for position in rng.sample(range(len(text)), n_edits):
        chars[position] = rng.choice(["", "q", "q" + text[position]])
    return "".join(chars)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab\0r", min_size=1, max_size=150),
    st.text("ab\0r", min_size=1, max_size=150),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    pattern, text = pattern.encode(), text.encode()
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    matcher = ShortPatternMatcher([b"other", pattern[:32]])
    distances = matcher.best_distances(
        np.array([1]), np.frombuffer(text, np.uint8), np.array([0]), len(text)
    )
    assert distances.tolist() == [reference_edit_distance(pattern[:32], text)]


@pytest.mark.parametrize("error_percent", [0, 2, 10, 30])
def test_finds_exactly_the_matches_within_max_edit_distance(error_percent):
    rng = random.Random(error_percent)
    originals = [
        prose(f"item {n}", n_words) for n, n_words in enumerate([3, 5, 9, 20, 45])
    ]
    originals += ["ab" * 30, "xyz 12 fgh", "wxy"]
    patterns = [normalized(text.encode()) for text in originals]
    texts = []
    for n in range(240):
        max_edits = len(patterns[n % 8]) * error_percent // 100
        leaked_text = apply_random_edits(
            originals[n % 8], max(0, max_edits + rng.randint(-2, 2)), rng
        )
        texts.append(
            (
                prose(n, rng.choice([0, 9]))
                + leaked_text
                + prose(-n, rng.choice([0, 9]))
            ).encode()
        )
    matches_per_text = PieceIndex(list(enumerate(patterns)), error_percent).matches(
        list(map(normalized, texts))
    )
    for text, matches in zip(texts, matches_per_text):
        distances = {
            n: reference_edit_distance(pattern, normalized(text))
            for n, pattern in enumerate(patterns)
        }
        expected = {
            n: distance
            for n, distance in distances.items()
            if 100 * distance <= len(patterns[n]) * error_percent
        }
        assert matches == expected
    assert 60 < sum(map(bool, matches_per_text)) < 240


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_matches_edge_case_rows_in_one_scan_regardless_of_block_count(
    spark, block_bytes, monkeypatch
):
    blocks_per_scan = []
    original_scan = decontamination._scan
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: blocks_per_scan.append(len(args[1])) or original_scan(*args),
    )
    first = prose("first", 30)
    second = prose("second", 30)
    null_id_text = prose("unnamed", 30)
    benchmark = items(
        spark,
        [
            (1, first),
            (1, first),
            (2, second),
            (None, null_id_text),
            (3, None),
            (4, ""),
            (5, "2 + 2"),
        ],
    )
    rows = [
        (
            1,
            f"{prose(1)} {first.upper().replace(' ', '  ')} {second[:50]}q{second[50:]}",
        ),
        (2, prose(2, 400_000) + second),
        (2, prose(3)),
        (None, null_id_text),
        (None, null_id_text),
        (3, first[:90]),
        (4, first[90:]),
        (5, None),
        (6, ""),
        (7, "is 2 + 2?"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = with_benchmark_matches(docs, benchmark, block_bytes=block_bytes)
    actual = [
        (row.doc_id, row.contaminated, list(map(tuple, row.matches)))
        for row in result_df.drop("text").collect()
    ]
    expected_contaminated = [
        (1, True, [(1, 0), (2, 1)]),
        (2, True, [(2, 0)]),
        *[(None, True, [(None, 0)])] * 2,
    ]
    expected_contaminated.append((7, True, [(5, 0)]))
    assert sorted(actual, key=repr) == sorted(
        expected_contaminated + [(n, False, []) for n in range(2, 7)], key=repr
    )
    assert len(blocks_per_scan) == 1 and (blocks_per_scan[0] > 1) == (
        block_bytes == 300
    )


def test_joins_many_matches_without_broadcast(spark, nothing_fits_a_broadcast):
    item = prose("item", 20)
    result_df = with_benchmark_matches(
        documents(spark, [(None, item)] * 30 + [(1, prose(1))]),
        items(spark, [(1, item)]),
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "contaminated")
        == [(1, False)] + [(None, True)] * 30
    )


def test_empty_tables(spark):
    assert (
        with_benchmark_matches(
            documents(spark, []), items(spark, [(1, prose(1))])
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        with_benchmark_matches(documents(spark, [prose(1)]), items(spark, [])),
        "contaminated",
    ) == [(False,)]
