"""Importance resampling to select the documents most similar to a target corpus (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets. A bucket's gain is the log ratio of its frequency in the target to its
frequency in the corpus, and a document's weight is the mean gain of its features.

Web text has many duplicate lines, so features are extracted once per distinct line in the corpus and weighted by the
line's occurrence count. Each document is reduced to an outline: its line digests and its boundary bigrams (``seams``),
which span consecutive lines. The text is shuffled only once, as lines.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.exact import floor_share, integer_divide
from demandlake.llm.arrays import (
    as_list,
    build_translation_table,
    byte_lengths,
    flatten_bytes,
    slices_by_size,
)
from demandlake.llm.columns import (
    CHUNK_BYTES,
    document_key,
    map_text_chunks,
    unique_column_name,
    utf8_bytes,
)
from demandlake.operators.joins import KEY_SLICES, join_lookup
from demandlake.operators.ranking import number_rows
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel

N_BUCKETS = 10_000

# Bucket counts and gains are each stored in a single array; this limit caps its size at 8 MB.
MAX_BUCKETS = 1 << 20

SAMPLE_FRACTION = 0.25
MIN_WORDS = 20
SEED = 7

# Longer lines are split at word boundaries, and each segment is treated as a line.
SEGMENT_BYTES = 1 << 16

# Fixed-point scale: logarithms are stored as integer thousandths.
SCALE = 1000

_WORD_AND_NEWLINE_TABLE = build_translation_table(rb"[0-9a-z\x80-\xff\n]")

_OUTLINE_TYPE = pa.struct({"digests": pa.list_(pa.binary()), "seams": pa.binary()})
_SEGMENT_TYPE = pa.struct({"digest": pa.binary(), "buckets": pa.binary()})
_TOTAL_TYPE = pa.struct({"gain": pa.int64(), "n_features": pa.int64()})


def segments(text: bytes, max_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """Return the lines that contain a word, lowercased and trimmed, with separators replaced by spaces."""
    parts = []
    for line in text.translate(_WORD_AND_NEWLINE_TABLE).split(b"\n"):
        start = 0
        while (end := line.find(b" ", start + max_bytes)) >= 0:
            parts.append(line[start:end].strip())
            start = end
        parts.append(line[start:].strip())
    return list(filter(None, parts))


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes features into buckets with CRC-32. Bucket ids are packed as bytes using the smallest dtype that fits."""

    size: int

    def __post_init__(self):
        if not 1 <= self.size <= MAX_BUCKETS:
            raise ValueError(f"the number of buckets must be from 1 to {MAX_BUCKETS}")

    def _pack(self, checksums: list[int]) -> bytes:
        return (
            (np.array(checksums, np.uint32) % self.size)
            .astype(np.min_scalar_type(self.size))
            .tobytes()
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket ids and the offsets that delimit each list."""
        (data, offsets), dtype = flatten_bytes(packed), np.min_scalar_type(self.size)
        return data.view(dtype), offsets // dtype.itemsize

    def within(self, segment: bytes) -> bytes:
        """Hash a segment's unigrams and bigrams. Each bigram's checksum continues from that of its first word."""
        words = segment.split()
        unigram_hashes = list(map(zlib.crc32, words))
        return self._pack(
            [
                *unigram_hashes,
                *map(
                    zlib.crc32, words[1:], map(zlib.crc32, repeat(b" "), unigram_hashes)
                ),
            ]
        )

    def between(self, text_segments: list[bytes]) -> bytes:
        """Hash the boundary bigrams formed by each segment's last word and the next segment's first word."""
        bigrams = (
            left.rpartition(b" ")[2] + b" " + right.partition(b" ")[0]
            for left, right in pairwise(text_segments)
        )
        return self._pack(list(map(zlib.crc32, bigrams)))


def _map_texts(func, return_type: pa.DataType, texts: Column) -> Column:
    return map_text_chunks(
        lambda chunk: pa.array(list(map(func, as_list(chunk))), return_type),
        return_type,
        texts,
    )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], buckets: FeatureHasher
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets.size, np.int64)
    for batch in batches:
        for row_slice in slices_by_size(byte_lengths(batch["buckets"]), CHUNK_BYTES):
            bucket_ids, offsets = buckets.unpack(batch["buckets"][row_slice])
            np.add.at(
                counts,
                bucket_ids,
                np.repeat(batch["occurrences"][row_slice].to_numpy(), np.diff(offsets)),
            )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


class SegmentedCorpus:
    """A corpus materialized as two tables: ``outlines``, one per row, and the ``distinct_segments`` they reference."""

    def __init__(
        self,
        texts: DataFrame,
        buckets: FeatureHasher,
        segment_bytes: int = SEGMENT_BYTES,
    ):
        """``texts`` must have a ``text`` column. Other columns are passed through to ``outlines``."""
        self.buckets = buckets
        split_text = partial(segments, max_bytes=segment_bytes)

        def build_outline(text: bytes) -> tuple[list[bytes], bytes]:
            text_segments = split_text(text)
            return list(map(xxhash.xxh3_128_digest, text_segments)), buckets.between(
                text_segments
            )

        def featurize_segment(segment: bytes) -> tuple[bytes, bytes]:
            return xxhash.xxh3_128_digest(segment), buckets.within(segment)

        outlines = (
            texts.withColumns(
                {
                    "text": _map_texts(build_outline, _OUTLINE_TYPE, utf8_bytes()),
                    "row": F.monotonically_increasing_id(),
                }
            )
            .select("*", "text.*")
            .drop("text")
        )
        distinct_segments = (
            texts.select(
                _map_texts(split_text, pa.list_(pa.binary()), utf8_bytes()).alias(
                    "parts"
                )
            )
            .select(F.explode_outer("parts").alias("segment"))
            .where("segment IS NOT NULL")
            .groupBy("segment")
            .agg(F.count("*").alias("occurrences"))
            .select(
                _map_texts(featurize_segment, _SEGMENT_TYPE, F.col("segment")).alias(
                    "features"
                ),
                "occurrences",
            )
            .select("features.*", "occurrences")
        )
        self.outlines = materialize(outlines)
        self.distinct_segments = materialize(distinct_segments)

    def bucket_counts(self) -> np.ndarray:
        """Count features per bucket: segment features once per occurrence, and each boundary bigram once."""
        bucket_lists = self.distinct_segments.select("buckets", "occurrences").union(
            self.outlines.select("seams", F.lit(1))
        )
        partial_sums = bucket_lists.mapInArrow(
            partial(_count_buckets, buckets=self.buckets), "bucket long, count long"
        )
        totals = (
            partial_sums.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(self.buckets.size, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return counts

    def total_gains(self, gains: np.ndarray) -> DataFrame:
        """Return each row's passthrough columns, ``n_features`` and total ``gain``. Each segment is summed once."""
        buckets = self.buckets

        def sum_gains(packed: pa.Array) -> pa.Array:
            bucket_ids, offsets = buckets.unpack(packed)
            prefix_sums = np.concatenate([[0], np.cumsum(gains[bucket_ids])])
            return pa.StructArray.from_arrays(
                [np.diff(prefix_sums[offsets]), np.diff(offsets)],
                fields=list(_TOTAL_TYPE),
            )

        def compute_totals(
            df: DataFrame, packed_col: str, *keep_cols: str
        ) -> DataFrame:
            return df.select(
                *keep_cols,
                map_text_chunks(sum_gains, _TOTAL_TYPE, F.col(packed_col)).alias(
                    "total"
                ),
            ).select(*keep_cols, "total.*")

        segment_totals = materialize(
            compute_totals(self.distinct_segments, "buckets", "digest", "occurrences")
        )
        n_occurrences = segment_totals.agg(F.sum("occurrences")).first()[0] or 0
        # Fewer than KEY_SLICES segments can exceed this threshold. The rest grow with the corpus and are never broadcast.
        hot_segments = F.broadcast(
            segment_totals.where(F.col("occurrences") > n_occurrences // KEY_SLICES)
        )
        segment_refs = self.outlines.select("row", F.explode("digests").alias("digest"))
        cold_matches = segment_refs.join(
            hot_segments.select("digest"), "digest", "anti"
        ).join(segment_totals.hint("merge"), "digest")
        sum_exprs = [F.sum(name).alias(f"{name}_within") for name in _TOTAL_TYPE.names]
        within_totals = (
            segment_refs.join(hot_segments, "digest")
            .union(cold_matches)
            .groupBy("row")
            .agg(*sum_exprs)
        )

        passthrough_cols = self.outlines.drop(*_OUTLINE_TYPE.names).columns
        total_exprs = [
            F.expr(f"{name} + nvl({name}_within, 0) AS {name}")
            for name in _TOTAL_TYPE.names
        ]
        boundary_totals = compute_totals(self.outlines, "seams", *passthrough_cols)
        return boundary_totals.join(within_totals.hint("merge"), "row", "left").select(
            *passthrough_cols, *total_exprs
        )


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log frequency ratio, with add-one smoothing, scaled and floored."""
    smoothed_corpus = corpus_counts + 1
    smoothed_target = target_counts + 1
    ratio = (smoothed_target * float(smoothed_corpus.sum())) / (
        smoothed_corpus * float(smoothed_target.sum())
    )
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    n_buckets: int = N_BUCKETS,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return ``key`` (see ``document_key``), a unique ``row``, ``n_features`` and ``weight`` for each row of ``docs``.

    Words are runs of lowercased ASCII letters, digits and non-ASCII characters. Features are all unigrams and bigrams,
    and the weight is their mean gain with respect to the ``text`` of ``target``, rounded down.

    Null, empty and wordless texts have no features and weight 0. Texts are never truncated. Duplicate rows and rows
    with a null or shared id are all counted and returned. An empty target is treated as a uniform distribution.
    Other columns are ignored, and empty input returns no rows. ``segment_bytes`` does not affect the result.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be at least 1")
    buckets = FeatureHasher(n_buckets)

    def segment_and_count(texts: DataFrame) -> tuple[SegmentedCorpus, np.ndarray]:
        segmented = SegmentedCorpus(texts, buckets, segment_bytes)
        return segmented, segmented.bucket_counts()

    inputs = [docs.select(document_key().alias("key"), "text"), target.select("text")]
    (corpus, corpus_counts), (_, target_counts) = run_in_parallel(
        docs.sparkSession, [partial(segment_and_count, texts) for texts in inputs]
    )
    divisor = F.greatest("n_features", F.lit(1))
    weight = integer_divide(F.col("gain") - F.pmod("gain", divisor), divisor)
    totals = corpus.total_gains(bucket_log_ratios(corpus_counts, target_counts))
    return materialize(
        totals.select("key", "row", "n_features", weight.alias("weight"))
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def sample_by_importance(
    weights: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``score`` and a 1-based ``rank`` (null if not sampled) to the output of ``compute_importance_weights``.

    The score is the weight plus Gumbel noise derived from ``seed`` and the id, so the top scores form a deterministic
    sample without replacement. The sample size is ``fraction`` of the rows with at least ``min_words`` words, rounded
    down. Ties go to the smaller id; a null id is hashed as an empty string and sorts last.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to draw must be from 0 to 1")
    scored = weights.withColumn(
        "score", F.col("weight") + _gumbel_noise(F.col("key.doc_id"), seed)
    )
    has_min_words = F.col("n_features") >= 2 * min_words - 1
    sort_order = [
        F.desc("score"),
        F.asc_nulls_last("key.doc_id"),
        F.col("key.text_hash"),
        F.col("row"),
    ]
    rank = F.when(
        F.col("position") < floor_share(F.col("n_rows"), fraction),
        F.col("position") + 1,
    )
    ranked = number_rows(scored.where(has_min_words), sort_order).select(
        *scored.columns, rank.alias("rank")
    )
    return ranked.unionByName(scored.where(~has_min_words), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Filter ``docs`` to the rows ``sample_by_importance`` selects. Duplicates are all kept if any copy is sampled."""
    join_key = unique_column_name(docs, "key")
    sampled = sample_by_importance(
        compute_importance_weights(docs, target), fraction, min_words, seed
    ).where("rank IS NOT NULL")
    sampled_keys = materialize(sampled.select(F.col("key").alias(join_key)).distinct())
    return join_lookup(
        docs.withColumn(join_key, document_key()), sampled_keys, [join_key], "semi"
    ).drop(join_key)
