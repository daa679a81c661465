"""Arrow and NumPy helpers for vectorized text processing within a task."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GRAM_BYTES = 8


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``; each sums to less than ``limit`` plus its last element."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array with the given value lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def as_list(texts: pa.Array) -> list[bytes]:
    """Convert to a Python list; several times faster than ``to_pylist`` for many short values."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def byte_grams(data: np.ndarray) -> np.ndarray:
    """Encode the 8 bytes at each position as a big-endian integer, preserving sort order. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_translation_table(char_class: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes outside the regex ``char_class`` to spaces."""
    return bytes(
        byte if re.match(char_class, bytes([byte])) else ord(" ")
        for byte in bytes(range(256)).lower()
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace. Return each word's text index and dictionary code, in order, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    words = word_lists.flatten().view(pa.large_binary())
    non_empty = byte_lengths(words) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
