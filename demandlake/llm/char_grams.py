"""Hashed character n-gram features and their per-class document frequencies."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from demandlake.llm.arrays import differs_from_previous

SHORTEST, LONGEST = 3, 7

SLOT_BITS = 22
N_SLOTS = 1 << SLOT_BITS

# Long texts are hashed in overlapping chunks of this many characters.
STRETCH_CHARS = 1 << 16

# Counts are shuffled as compressed blocks of this many slots, which takes far fewer bytes than one row per slot.
_BLOCK_SLOTS = 1 << 15
_BLOCK_SCHEMA = "block long, counts binary"

# The 32-bit FNV prime, and 2**32 divided by the golden ratio.
_FOLD = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def _sorted_unique(slots: np.ndarray) -> np.ndarray:
    sorted_slots = np.sort(slots)
    return sorted_slots[differs_from_previous(sorted_slots)]


def _hash_ngrams(chunk: str) -> np.ndarray:
    code_points = np.maximum(
        np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
    )
    hashes = [code_points * _SPREAD]
    for length in range(1, LONGEST):
        hashes.append(hashes[-1][:-1] * _FOLD ^ code_points[length:])
    return np.concatenate(hashes[SHORTEST - 1 :]) * _SPREAD >> 32 - SLOT_BITS


def gram_slots(text: bytes, mask: np.ndarray | None = None) -> np.ndarray:
    """Return the sorted distinct hash slots of all n-grams in a text, optionally filtered by a boolean ``mask``.

    The text is NFKC-normalized, case-folded and padded with a space at each end. Control characters count as spaces.
    """
    normalized = (
        f" {unicodedata.normalize('NFKC', text.decode(errors='replace')).casefold()} "
    )
    unique_slots = np.empty(0, np.uint32)
    for start in range(0, len(normalized), STRETCH_CHARS):
        slots = _hash_ngrams(normalized[start : start + STRETCH_CHARS + LONGEST - 1])
        unique_slots = _sorted_unique(
            np.concatenate(
                [unique_slots, slots if mask is None else slots[mask.take(slots)]]
            )
        )
    return unique_slots


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    frames = [
        compress(counts.astype(np.min_scalar_type(counts.max())).tobytes())
        for counts in blocks.values()
    ]
    return pa.record_batch(
        {"block": pa.array(blocks, pa.int64()), "counts": pa.array(frames, pa.binary())}
    )


def _deserialize_block(frame: bytes) -> np.ndarray:
    data = zstandard.decompress(frame)
    return np.frombuffer(data, f"u{len(data) // _BLOCK_SLOTS}").astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, N_SLOTS), np.uint32)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            counts[label][gram_slots(text.as_py())] += 1
    yield _serialize_blocks(
        {
            block_id: block
            for block_id, block in enumerate(counts.reshape(-1, _BLOCK_SLOTS))
            if block.any()
        }
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for block_id, frame in zip(batch["block"].to_pylist(), batch["counts"]):
            sums[block_id] = sums.get(block_id, 0) + _deserialize_block(frame.as_py())
    yield _serialize_blocks(sums)


def count_slots_by_class(examples: DataFrame) -> np.ndarray:
    """Count the rows whose binary ``text`` contains each slot, per ``label`` (0 or 1), as a (2, ``N_SLOTS``) array."""
    partial_counts = examples.select("label", "text").mapInArrow(
        _count_slots, _BLOCK_SCHEMA
    )
    counts = np.zeros((2, N_SLOTS), np.int64)
    for block_id, frame in (
        partial_counts.repartition("block")
        .mapInArrow(_sum_blocks, _BLOCK_SCHEMA)
        .collect()
    ):
        counts.reshape(-1, _BLOCK_SLOTS)[block_id] = _deserialize_block(frame)
    return counts
