"""Tests for sequence packing, including reconstructing the documents from the packed sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandlake.llm import packing, queries
from demandlake.llm.packing import PackingSettings
from demandlake.llm.tokens import Encoder
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "ΟΔΟΣ",
    "İ",
    "e",
    "\u0301",
    "'s",
    "'",
    "12",
    "<|endoftext|>",
    *"😀\0 \t\n\x0b\x1c\x85\xa0",
]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def plain_ids(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def word_encoder(tokenizer_json) -> Encoder:
    return Encoder(tokenizer_json, 2, memo={})


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts, word_encoder, plain_ids):
    token_ids, counts = word_encoder.encode(pa.array([text.encode() for text in texts]))
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == list(map(plain_ids, texts))


def test_each_size_class_packs_fixed_count_per_bin():
    lengths = np.array([60, 51, 50, 34, 40, 45, 33, 26, 30, 41, 9, 20, 25])
    bin_ids = packing.assign_harmonic_bins(
        lengths, PackingSettings(capacity=100, n_classes=4)
    )
    bin_contents = [
        lengths[bin_ids == bin_id].tolist() for bin_id in range(bin_ids.max() + 1)
    ]
    assert bin_contents == [
        [60],
        [51],
        [50, 34],
        [40, 45],
        [33, 26, 30],
        [41, 9, 20, 25],
    ]


def reference_harmonic_bins(
    lengths: list[int], capacity: int, n_classes: int
) -> list[list[int]]:
    """Add each length to the open bin of its size class, then pack the remainder with first-fit decreasing."""
    closed_bins = []
    open_bins = defaultdict(list)
    mixed_bins = []
    for length in lengths:
        k = min(capacity // length, n_classes)
        open_bins[k].append(length)
        if k < n_classes and len(open_bins[k]) == k:
            closed_bins.append(open_bins.pop(k))
    for length in sorted(
        (length for open_bin in open_bins.values() for length in open_bin), reverse=True
    ):
        if (
            target_bin := next(
                (
                    candidate
                    for candidate in mixed_bins
                    if sum(candidate) + length <= capacity
                ),
                None,
            )
        ) is None:
            mixed_bins.append(target_bin := [])
        target_bin.append(length)
    return closed_bins + mixed_bins


@given(
    lengths=st.lists(st.integers(1, 60), min_size=1, max_size=200),
    n_classes=st.integers(2, 9),
)
def test_harmonic_bins_match_reference(lengths, n_classes):
    bin_ids = packing.assign_harmonic_bins(
        np.array(lengths), PackingSettings(capacity=60, n_classes=n_classes)
    )
    bin_contents = [
        np.array(lengths)[bin_ids == bin_id].tolist()
        for bin_id in range(bin_ids.max() + 1)
    ]
    assert sorted(map(sorted, bin_contents)) == sorted(
        map(sorted, reference_harmonic_bins(lengths, 60, n_classes))
    )


def test_pieces_with_skewed_doc_id_are_balanced_across_shards(spark):
    pieces = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0L AS start",
        "10L AS length",
        "10L AS doc_tokens",
        "id AS _metadata",
    )
    packed = packing.assign_sequences(
        pieces, PackingSettings(capacity=40, shard_pieces=100)
    ).collect()
    assert sorted(piece["_metadata"] for piece in packed) == list(range(6000))
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == 6000
    assert max(Counter(piece.sequence_id >> 32 for piece in packed).values()) < 150


def test_splitting_is_bounded_and_can_be_disabled():
    plans = packing.build_split_plans(PackingSettings())
    assert all(
        sum(plan) == length and len(plan) <= 4 for length, plan in enumerate(plans)
    )
    assert packing.build_split_plans(PackingSettings(max_padding=1))[1:] == [
        (length,) for length in range(1, 4097)
    ]


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_json, plain_ids
):
    rng = random.Random(0)
    packing_settings = PackingSettings(capacity=96, n_classes=8, shard_pieces=100)
    texts = [None, "", *(prose(n, rng.randint(1, 120)) for n in range(200))]
    pieces = packing.tokenize_and_split(
        with_conflicting_columns(documents(spark, texts)),
        tokenizer_json,
        2,
        packing_settings,
    )
    packed = packing.assign_sequences(
        with_conflicting_columns(pieces), packing_settings
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed, 7, packing_settings).collect()
    }

    reconstructed = defaultdict(list)
    for piece in packed.orderBy("doc_id", "start").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        assert (
            piece.offset in sequences[piece.sequence_id].offsets
            and piece.SHARD == "mine"
        )
    assert reconstructed == dict(enumerate(map(plain_ids, texts)))
    for sequence in sequences.values():
        n_pad_tokens = (
            0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        )
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * n_pad_tokens
        )


def test_layout_is_complete_contiguous_dense_and_independent_of_partitioning(
    spark, small_dir, plain_ids
):
    docs = queries.read(spark, small_dir, "documents")
    layout = queries.packed_documents(spark, small_dir)
    token_ids = {
        row.doc_id: np.array(plain_ids(row.text), "<u4") for row in docs.collect()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in layout.collect():
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_spans(spans: list[tuple[int, int]]) -> int:
        starts, lengths = zip(*sorted(spans))
        assert starts == tuple(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert {
        doc_id: sum_contiguous_spans(spans) for doc_id, spans in spans_by_doc.items()
    } == {n: len(token_ids[n]) for n in token_ids}
    sequence_lengths = list(map(sum_contiguous_spans, spans_by_sequence.values()))
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.985 * 4096 * len(
        sequence_lengths
    )
    assert collect_sorted_tuples(
        queries.sequence_layout(docs.repartition(5))
    ) == collect_sorted_tuples(layout)


def test_edge_case_rows_are_packed_without_token_loss(spark):
    layout = queries.sequence_layout(
        documents(
            spark, [(1, "a b"), (1, "a b"), (None, None), (2, "cat " * 1_000_000)]
        )
    )
    assert collect_sorted_tuples(layout.groupBy("doc_id").sum("length")) == [
        (1, 6),
        (2, 1_000_001),
        (None, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.sequence_layout(documents(spark, [])).collect() == []
