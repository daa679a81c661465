"""Near-duplicate detection with SimHash: an exact, tiled fingerprint comparison pruned by popcount.

Fingerprints within Hamming distance ``radius`` have popcounts that differ by at most ``radius``. Distinct
fingerprints are therefore partitioned into tiles of equal popcount, and only tiles with popcounts that close are
compared, using XOR and bit counts in numpy.

The same bound holds for the sum of the per-segment popcount differences. Larger corpora use more segments, which
keeps the number of candidate pairs per tile small. This affects performance but never the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandlake.llm.columns import (
    document_key,
    map_text_chunks,
    unique_column_name,
    utf8_bytes,
)
from demandlake.llm.components import connected_components, spanning_edges
from demandlake.llm.salting import group_totals, join_totals, add_salt
from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 4096

# Upper bound on segments times radius, which limits each popcount vector to some tens of thousands of neighbours.
_MAX_SPREAD = 45

_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARE_BATCH_ROWS = 16
_MAX_BUFFERED_EDGES = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes, counting duplicates.

    A-Z is lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.uint64)[0])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    unsigned = np.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64
    )
    return pa.array(unsigned.view(np.int64))


def _choose_bit_segments(
    n_fingerprints: int, radius: int, tile_size: int
) -> list[range]:
    """Choose the fewest bit segments for which fingerprints with equal popcounts are expected to fit in one tile."""
    for n_segments in range(1, max(1, _MAX_SPREAD // max(radius, HAMMING_RADIUS)) + 1):
        segments = [
            range(*bounds)
            for bounds in pairwise(
                FINGERPRINT_BITS * n // n_segments for n in range(n_segments + 1)
            )
        ]
        collision_probability = prod(
            comb(2 * len(bits), len(bits)) / 4 ** len(bits) for bits in segments
        )
        if n_fingerprints * collision_probability <= tile_size:
            break
    return segments


def _population_counts(segments: list[range]) -> Column:
    def popcount(bits: range) -> Column:
        return F.bit_count(
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", FINGERPRINT_BITS - bits.stop),
                FINGERPRINT_BITS - len(bits),
            )
        )

    return F.array(*map(popcount, segments))


def _popcount_deltas(n_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Enumerate the per-segment popcount changes that flipping up to ``radius`` bits can produce."""
    if n_segments == 0:
        return [()]
    return [
        (delta, *rest)
        for delta in range(-radius, radius + 1)
        for rest in _popcount_deltas(n_segments - 1, radius - abs(delta))
    ]


def find_candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the unique tile pairs (``left``, ``right``) whose popcounts allow a match within ``radius``.

    ``fingerprints`` must be materialized and distinct. Fingerprints with equal popcounts are hash-partitioned into
    enough tiles to keep each near ``tile_size``.
    """
    n_fingerprints = fingerprints.count()
    segments = _choose_bit_segments(n_fingerprints, radius, tile_size)
    popcounts = add_salt(
        fingerprints.select(
            "fingerprint", _population_counts(segments).alias("counts")
        ),
        "fingerprint",
    )
    tile_counts = group_totals(
        popcounts, ["counts"], F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tile_key = F.struct(
        "counts", F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("number")
    ).alias("tile")
    members = F.collect_list("fingerprint").alias("members")
    tiles = materialize(
        join_totals(popcounts, tile_counts, ["counts"]).groupBy(tile_key).agg(members)
    )

    forward_deltas = [
        list(deltas)
        for deltas in _popcount_deltas(len(segments), radius)
        if deltas >= (0,) * len(segments)
    ]
    tile_pairs = (
        tiles.select(
            F.col("tile").alias("home"),
            F.explode(F.from_json(F.lit(str(forward_deltas)), "array<array<int>>")),
        )
        .select(
            "home",
            F.zip_with("home.counts", "col", lambda count, delta: count + delta).alias(
                "counts"
            ),
        )
        .join(tiles.select("tile", "tile.counts"), "counts")
        .where("home <= tile")
    )
    # Partition by comparison cost: the pairs take so few bytes that Spark would otherwise put them all in one task.
    n_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        n_fingerprints // (4 * TILE_SIZE),
    )
    for join_key, side in (("home", "left"), ("tile", "right")):
        tile_pairs = tile_pairs.repartition(n_partitions, join_key).join(
            tiles.toDF(join_key, side)
            .repartition(n_partitions, join_key)
            .hint("merge"),
            join_key,
        )
    return tile_pairs.select("left", "right")


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield two tiles' fingerprint pairs within ``radius``, in batches that keep the XOR results in the CPU cache."""
    for start in range(0, len(left), _COMPARE_BATCH_ROWS):
        rows = left[start : start + _COMPARE_BATCH_ROWS]
        matches = np.flatnonzero(
            np.bitwise_count((rows[:, None] ^ right).view(np.uint64)) <= radius
        )
        if len(matches):
            yield np.stack([rows[matches // len(right)], right[matches % len(right)]])


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs and yield only spanning edges, so large near-duplicate clusters don't emit every pair."""

    def build_spanning_batch(edge_buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(spanning_edges(np.concatenate(edge_buffer, axis=1))), ["node", "other"]
        )

    edge_buffer, n_buffered = [], 0
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            for edges in _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                edge_buffer.append(edges)
                n_buffered += edges.shape[1]
                if n_buffered >= _MAX_BUFFERED_EDGES:
                    yield build_spanning_batch(edge_buffer)
                    edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield build_spanning_batch(edge_buffer)


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the salted per-row fingerprints, and the ``first`` document in each distinct fingerprint's component."""
    if shingle_words < 1 or radius < 0 or tile_size < 1:
        raise ValueError(
            "shingle_words and tile_size must be positive, and radius not negative"
        )
    fingerprint_expr = map_text_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        pa.int64(),
        utf8_bytes(),
    )
    doc_fingerprints = add_salt(
        materialize(
            docs.select(
                document_key().alias("key"), fingerprint_expr.alias("fingerprint")
            )
        ),
        "key",
    )
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct = materialize(
        group_totals(
            doc_fingerprints, ["fingerprint"], F.min(nulls_last_key).alias("first")
        )
    )

    tile_pairs = find_candidate_tile_pairs(distinct, radius, tile_size)
    # The edges a task keeps depend on its input order, so materialize them before any shuffle.
    edges = materialize(
        tile_pairs.mapInArrow(
            partial(_compare_tiles, radius=radius), "node long, other long"
        )
    )
    components = distinct.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    components = add_salt(
        components.withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint"
    )
    representatives = group_totals(components, ["root"], F.min("first").alias("first"))
    return doc_fingerprints, join_totals(
        components.drop("first"), representatives, ["root"]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Long texts are never truncated; null
    texts and those without words have fingerprint zero and match like any other. Duplicate rows are all returned,
    and sharing an id does not connect rows. A row with a null id still connects its neighbours, and a component with
    only null ids has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints, groups = _group_fingerprints(
        docs, shingle_words, radius, tile_size
    )
    grouped = join_totals(doc_fingerprints, groups, ["fingerprint"])
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    All columns are preserved. Null ids sort last, and ties are broken by a hash of the text.
    """
    doc_fingerprints, groups = _group_fingerprints(
        docs, shingle_words, radius, tile_size
    )
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    representatives = groups.where("fingerprint = root").select(
        "first.key", F.lit(True).alias("stays")
    )
    # Most groups are singletons. The lookup holds only the other rows, so texts are shuffled at most once.
    duplicate_lookup = (
        doc_fingerprints.groupBy("key")
        .count()
        .join(representatives, "key", "left")
        .where("stays IS NULL OR count > 1")
    )
    duplicate_lookup = materialize(
        duplicate_lookup.select("key", "stays").toDF(key_col, keep_col)
    )
    flagged = join_lookup(
        docs.withColumn(key_col, document_key()),
        duplicate_lookup.fillna(False),
        [key_col],
        "left",
    )
    deduplicated = flagged.where(F.isnull(keep_col))
    if not duplicate_lookup.where(F.col(keep_col)).isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)
