"""Tests for repeated-substring removal, checked against a brute-force count of every window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import anchors, suffix_sort
from demandlake.llm.arrays import flatten_bytes
from demandlake.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import traffic

FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"\0" * 11, b"abc" * 7]
REPETITIVE_BYTES = st.lists(st.sampled_from(FRAGMENTS)).map(b"".join)


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            removed_mask[i : i + length] |= window_counts[text[i : i + length]] > 1
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (
                doc_id,
                len(text),
                list(zip(span_bounds[::2], span_bounds[1::2])),
                kept_bytes,
            )
        )
    return sorted(expected, key=repr)


def assert_matches_brute_force(spark, rows: list[tuple], length: int, **kwargs):
    actual = remove_repeats(documents(spark, rows), length, **kwargs).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in actual
    ]
    assert sorted(actual, key=repr) == brute_force_repeats(rows, length)


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 90), st.sampled_from([1, 7, 10_000]))
def test_suffix_array_is_sorted_to_requested_depth(text, depth, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_SUFFIXES_AT_ONCE", batch_size)
        order = suffix_sort.suffix_array(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [text[i : i + depth].ljust(depth, b"\0") for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.integers(2, 30),
    st.integers(1, 30),
)
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(
    texts, length, n_grams
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_AT_ONCE", 50)
        pieces = anchors.split_anchored_pieces(
            *flatten_bytes(pa.array(texts)), length, min(n_grams, length)
        )
    covered_positions, anchor_by_window = [], {}
    for text_index, start, size, anchor, weight in zip(*pieces.values()):
        starts = range(start, start + size - length + 1)
        windows = [texts[text_index][i : i + length] for i in starts]
        covered_positions += [(text_index, i) for i in starts]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert weight == 2 or len(set(windows)) == len(windows)
    assert covered_positions == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - length + 1)
    ]


def test_edge_case_rows_match_brute_force(spark):
    passage = prose("passage", 90)
    duplicate_text = prose("twin")
    intra_doc_repeat = prose("inner", 80)
    min_length_text = "".join(random.Random(0).choices("abcdefgh", k=400))
    rows = [
        (1, prose(1) + passage + prose(2)),
        (2, passage),
        (None, prose(3) + passage),
        (None, prose(4)),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, prose(5)),
        (4, intra_doc_repeat + prose(6) + intra_doc_repeat),
        (5, None),
        (6, ""),
        (7, "x" * 400),
        (8, "y" * 401),
        (9, f"1{min_length_text}2"),
        (10, f"3{min_length_text}4"),
        (11, f"5{min_length_text[::-1][:399]}6"),
        (12, f"7{min_length_text[::-1][:399]}8"),
        (13, prose(7)[:300]),
        (14, prose(7)[300:600]),
        (15, prose(7)),
        (16, "short"),
        (17, "short"),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [3, 60])
def test_splitting_skewed_anchors_does_not_change_result(spark, length):
    rng = random.Random(1)
    passage = prose("hot", 25)
    base_words = prose("base", 40).split(" ")
    texts = [
        prose(n, 12) + passage[: rng.choice([40, 59, 61, 200])] + prose(-n, 12)
        for n in range(1, 80)
    ]
    texts += [
        " ".join(word + "x" * (rng.random() < 0.08) for word in base_words)
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + [passage] * 40)), length, shard_pieces=12
    )


def test_shorter_passage_search_matches_standalone_brute_force(spark):
    rng = random.Random(2)
    base_words = prose("base", 120).split(" ")
    texts = [
        " ".join(
            word + "x" * (rng.random() < 0.03)
            for word in base_words[rng.randrange(60) :]
        )
        for _ in range(12)
    ]
    texts += [
        f"{prose(n, 15)} {' '.join(base_words[n * 9 : n * 9 + 8])} {prose(-n, 15)}"
        for n in range(1, 12)
    ]
    rows = [*enumerate([*texts, texts[0], None]), (0, texts[0])]
    cleaned = remove_repeats(documents(spark, rows), 150, passage_bytes=30)
    expected = [
        (doc_id, n_bytes - len(kept_bytes))
        for doc_id, n_bytes, _, kept_bytes in brute_force_repeats(rows, 30)
    ]
    assert collect_sorted_tuples(cleaned, "doc_id", "n_passage_bytes") == expected


def test_removes_repeats_at_end_of_very_long_texts(spark):
    suffix = prose("ending", 100)
    long_text = prose("long", 300_000)
    docs = documents(spark, [f"{long_text}|{suffix}", f"?{suffix}", "ab" * 1_000_000])
    assert collect_sorted_tuples(remove_repeats(docs), "doc_id", "text") == [
        (0, f"{long_text}|"),
        (1, "?"),
        (2, ""),
    ]


def test_partial_utf8_sequences_do_not_merge_into_new_character(spark):
    cleaned = remove_repeats(
        documents(spark, ["<é0123456789è>", "[ĩ0123456789ê]", "(èabcdefghijé)"]), 11
    )
    assert collect_sorted_tuples(cleaned, "text", "kept_bytes")[1:] == [
        ("< >", b"<\xc3\xa8>"),
        ("[ ]", b"[\xc4\xaa]"),
    ]


def test_removes_short_passage_from_text_column_only_without_merging_words(spark):
    short_passage = " ".join(
        "".join(random.Random(n).choices("abcdefgh", k=5)) for n in range(60)
    )
    long_passage = prose("long passage", 90)
    docs = documents(
        spark,
        [
            f"the{short_passage}The end <{long_passage}>",
            f"a\n{short_passage} b",
            f"[{long_passage}]",
            prose(3),
        ],
    )
    cleaned = remove_repeats(docs, 400, passage_bytes=250)
    assert len(short_passage) < 400 and collect_sorted_tuples(
        cleaned, "doc_id", "text", "n_passage_bytes", "kept_bytes"
    ) == [
        (
            0,
            "the The end < >",
            len((short_passage + long_passage).encode()),
            f"the{short_passage}The end <>".encode(),
        ),
        (1, "a\n b", len(short_passage), f"a\n{short_passage} b".encode()),
        (2, "[ ]", len(long_passage.encode()), b"[]"),
        (3, prose(3), 0, prose(3).encode()),
    ]


def test_preserves_extra_columns_with_conflicting_names(spark):
    cleaned = remove_repeats(with_conflicting_columns(documents(spark, ["abcabc!"])), 3)
    assert collect_sorted_tuples(
        cleaned, "text", "n_bytes", "doc", "spans", "outcome", "`odd.name`"
    ) == [("!", 7, *["mine"] * 4)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_content_shared_by_near_duplicates_is_deduplicated_before_write(spark):
    rng = random.Random(3)
    base_text = prose("base", 300)
    edit_positions = rng.sample(range(len(base_text)), 600)
    rows = [(i, f"{base_text[:i]}#{base_text[i + 1 :]}") for i in edit_positions]
    with traffic(spark) as metrics:
        assert_matches_brute_force(spark, rows, 400, shard_pieces=128)
    assert 0 < metrics["rows_written"] < 60 * len(rows)
