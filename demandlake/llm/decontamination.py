"""Detect exact and approximate matches of benchmark items in documents using a pigeonhole filter.

An item that allows k edits is split into k + 1 pieces, so at least one piece must match exactly. Each exact hit is
verified with Myers' edit distance algorithm in two stages (Navarro and Baeza-Yates, 1999): first the group of pieces
around the hit, then the whole item. A true match always has a group with fewer errors than pieces, so there are no
false negatives within the maximum edit distance.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import accumulate, batched, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.arrays import GRAM_BYTES, expand_counts, byte_grams, slices_by_size
from demandlake.llm.columns import (
    CHUNK_BYTES,
    document_key,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from demandlake.llm.myers import (
    SHORT_PATTERN_BYTES,
    ShortPatternMatcher,
    min_edit_distance,
)
from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize

ERROR_PERCENT = 10

# Size of the benchmark block a task indexes at a time, and the maximum compressed blocks broadcast per scan.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_SCAN = 64

# Amount of text a task buffers when it has to iterate over multiple blocks.
_TEXT_BUFFER_BYTES = 64 << 20

_HIT_BATCH_SIZE = 1 << 15
_PREFILTER_BITS = 22

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_HITS_SCHEMA = pa.schema(
    {"row": pa.int64(), "item_id": pa.int64(), "distance": pa.int64()}
)


def normalized(text: bytes) -> bytes:
    """Case-fold and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.decode(errors="replace").casefold().split()).encode()


def max_edit_distance(n_bytes: int, error_percent: int = ERROR_PERCENT) -> int:
    """Return the number of edits allowed for an item: ``error_percent`` of its length, rounded down."""
    return n_bytes * error_percent // 100


def _prefilter_slot(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes * _HASH_MULTIPLIER >> np.uint64(64 - _PREFILTER_BITS)).view(
        np.int64
    )


class _PrefixIndex:
    """An index of pieces by their first ``width`` bytes, with a hash prefilter that cheaply rejects most positions."""

    def __init__(self, width: int, pieces: np.ndarray, first_grams: np.ndarray):
        self._shift = np.uint64(8 * (GRAM_BYTES - width))
        order = np.argsort(first_grams)
        self._pieces, self._leading = pieces[order], first_grams[order] >> self._shift
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_slot(self._leading)] = True

    def hits(self, text_grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece and text position of every prefix match, in bounded batches."""
        prefixes = text_grams >> self._shift
        positions = np.flatnonzero(self._sieve[_prefilter_slot(prefixes)])
        starts, ends = (
            np.searchsorted(self._leading, prefixes[positions], side)
            for side in ("left", "right")
        )
        for batch in slices_by_size(ends - starts, _HIT_BATCH_SIZE):
            hit, offset = expand_counts(ends[batch] - starts[batch])
            yield self._pieces[starts[batch][hit] + offset], positions[batch][hit]


class PieceIndex:
    """An index over a block of normalized, non-empty items, keyed by up to the first eight bytes of each piece."""

    def __init__(self, items: list[tuple[int | None, bytes]], error_percent: int):
        self._items = [
            (item_id, text, max_edit_distance(len(text), error_percent))
            for item_id, text in items
        ]
        pieces, parts = [], []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            bounds = [len(text) * n // (max_edits + 1) for n in range(max_edits + 2)]
            pieces_per_part = max(1, SHORT_PATTERN_BYTES // (bounds[-1] - bounds[-2]))
            for first_piece in range(0, max_edits + 1, pieces_per_part):
                part_bounds = bounds[first_piece : first_piece + pieces_per_part + 1]
                pieces += [
                    (
                        item_idx,
                        start,
                        end - start,
                        len(parts),
                        part_bounds[0],
                        len(part_bounds) - 2,
                    )
                    for start, end in zip(part_bounds, part_bounds[1:])
                ]
                parts.append(
                    text[part_bounds[0] : part_bounds[-1]][:SHORT_PATTERN_BYTES]
                )
        self._parts = ShortPatternMatcher(parts)
        self._grams = byte_grams(
            np.frombuffer(b"".join(text for _, text in items), np.uint8)
        )

        pieces = np.array(pieces, np.int32)
        (
            self._item,
            self._start,
            self._size,
            self._part,
            self._part_start,
            self._part_budget,
        ) = pieces.T.copy()
        self._source = (
            np.cumsum([0, *(len(text) for _, text in items)])[self._item] + self._start
        )
        widths = np.minimum(self._size, GRAM_BYTES)
        by_width = {
            width: np.flatnonzero(widths == width)
            for width in np.unique(widths).tolist()
        }
        self._beginnings = [
            _PrefixIndex(width, idx, self._grams[self._source[idx]])
            for width, idx in by_width.items()
        ]

    def _exact_hits(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece and text position of every exact match, in bounded batches."""
        text_grams = byte_grams(data)
        for piece, position in chain.from_iterable(
            prefix_index.hits(text_grams) for prefix_index in self._beginnings
        ):
            for bytes_compared in range(
                GRAM_BYTES, self._size[piece].max(initial=0), GRAM_BYTES
            ):
                offset = np.minimum(bytes_compared, self._size[piece] - GRAM_BYTES)
                is_match = (
                    text_grams.take(position + offset, mode="clip")
                    == self._grams[self._source[piece] + offset]
                )
                piece = piece[is_match]
                position = position[is_match]
            yield piece, position

    def _candidates(
        self, data: np.ndarray, offsets: list[int]
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, start // item length) for hits whose surrounding pieces pass verification."""
        candidates = set()
        for piece, position in self._exact_hits(data):
            item_start = position - self._start[piece]
            max_edits = self._part_budget[piece]
            starts = item_start + self._part_start[piece] - max_edits
            width = SHORT_PATTERN_BYTES + 2 * max_edits.max(initial=0)
            is_match = (
                self._parts.best_distances(self._part[piece], data, starts, width)
                <= max_edits
            )
            text_indices = (
                np.searchsorted(offsets, position[is_match], side="right") - 1
            )
            for text_idx, item_idx, start in zip(
                text_indices.tolist(),
                self._item[piece[is_match]].tolist(),
                item_start[is_match].tolist(),
            ):
                candidates.add(
                    (text_idx, item_idx, start // len(self._items[item_idx][1]))
                )
        return candidates

    def matches(self, texts: list[bytes]) -> list[dict[int | None, int]]:
        """For each normalized text, map the id of each item matched within its edit limit to its minimum distance."""
        joined = b"".join(texts)
        offsets = list(accumulate(map(len, texts), initial=0))
        distances = [{} for _ in texts]
        for text_idx, item_idx, window_idx in self._candidates(
            np.frombuffer(joined, np.uint8), offsets
        ):
            item_id, pattern, max_edits = self._items[item_idx]
            start = max(offsets[text_idx], window_idx * len(pattern) - max_edits)
            end = min(
                offsets[text_idx + 1], (window_idx + 2) * len(pattern) + max_edits
            )
            if (
                distances[text_idx].get(item_id) != 0
                and (distance := min_edit_distance(pattern, joined[start:end]))
                <= max_edits
            ):
                distances[text_idx][item_id] = min(
                    distance, distances[text_idx].get(item_id, distance)
                )
        return distances

    def hits(self, texts: list[bytes]) -> pa.RecordBatch:
        """Run ``matches`` in chunks and return a ``row`` index, ``item_id`` and ``distance`` for each match."""
        chunks = slices_by_size(np.array(list(map(len, texts))), CHUNK_BYTES)
        matches = enumerate(
            chain.from_iterable(self.matches(texts[chunk]) for chunk in chunks)
        )
        records = pa.array(
            [(row, *match) for row, items in matches for match in items.items()],
            pa.struct(_HITS_SCHEMA),
        )
        return pa.RecordBatch.from_struct_array(records)


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[bytes]:
    """Stream normalized, non-empty items as compressed blocks, flushing each once its text reaches ``block_bytes``."""
    block, n_bytes = [], 0
    for item_id, text in benchmark.select("item_id", utf8_bytes()).toLocalIterator():
        if text := normalized(bytes(text)):
            block.append((item_id, text))
            n_bytes += len(text)
        if n_bytes >= block_bytes:
            yield zstandard.compress(pickle.dumps(block))
            block, n_bytes = [], 0
    if block:
        yield zstandard.compress(pickle.dumps(block))


def _buffer_texts(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Buffer batches until they reach ``n_bytes``, then yield their keys and normalized texts."""
    keys, texts, buffered_bytes = [], [], 0
    for batch in batches:
        keys.append(batch["key"])
        texts += (normalized(text.as_py()) for text in batch["text"])
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= n_bytes:
            yield pa.concat_arrays(keys), texts
            keys, texts, buffered_bytes = [], [], 0
    if keys:
        yield pa.concat_arrays(keys), texts


def _scan(texts: DataFrame, blocks: Sequence[bytes], error_percent: int) -> DataFrame:
    """Return ``key``, ``item_id`` and ``distance`` per match in ``blocks``, reading and normalizing each text once."""
    broadcast_blocks = texts.sparkSession.sparkContext.broadcast(blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_index = lru_cache(1)(
            lambda block: PieceIndex(
                pickle.loads(zstandard.decompress(block)), error_percent
            )
        )
        for keys, buffered_texts in _buffer_texts(
            batches, _TEXT_BUFFER_BYTES if len(broadcast_blocks.value) > 1 else 0
        ):
            for block in broadcast_blocks.value:
                hits = load_index(block).hits(buffered_texts)
                yield hits.set_column(0, "key", keys.take(hits["row"]))

    return texts.mapInArrow(
        search,
        texts.selectExpr("key", "0L AS item_id", "0L AS distance").schema.toNullable(),
    )


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize the ``key`` (see ``document_key``) and ``matches`` of documents that contain a benchmark item."""
    if not 0 <= error_percent < 100 or block_bytes < 1:
        raise ValueError("need 0 <= error_percent < 100 and block_bytes >= 1")
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("text"))
    block_batches = batched(
        _iter_benchmark_blocks(benchmark, block_bytes), BLOCKS_PER_SCAN
    )
    hits = [
        materialize(_scan(texts, blocks, error_percent)) for blocks in block_batches
    ]
    return materialize(
        reduce(DataFrame.union, hits or [_scan(texts.limit(0), [], error_percent)])
        .groupBy("key", "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "distance"))).alias(
                "matches"
            )
        )
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array (``item_id``, ``distance``) to each row of ``docs``.

    After both are ``normalized``, a document matches an item if one of its substrings is within the item's
    ``max_edit_distance``, measured on UTF-8 bytes. Null and blank items never match. There is no minimum length, so
    filter out items too short to indicate contamination. The benchmark can be any size: documents are scanned, without
    a shuffle, once per ``BLOCKS_PER_SCAN`` blocks of ``block_bytes``.

    Null and empty documents are never flagged, and texts are never truncated. Rows with null or duplicate ids are
    matched on their own text; items that share an id report their minimum distance. Existing columns with the output
    names are replaced. Empty input returns an empty result, and an empty benchmark flags no documents.
    """
    key_col = unique_column_name(docs, "key")
    matches_col = unique_column_name(docs, "found")
    contaminated_docs = find_contaminated_documents(
        docs, benchmark, error_percent, block_bytes
    ).toDF(key_col, matches_col)
    match_fields = F.struct(
        F.isnotnull(matches_col).alias("contaminated"),
        F.coalesce(matches_col, F.array()).alias("matches"),
    )
    joined = join_lookup(
        docs.withColumn(key_col, document_key()), contaminated_docs, [key_col], "left"
    )
    return with_struct_fields(joined, match_fields).drop(key_col, matches_col)
