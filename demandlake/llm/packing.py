"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

Size class k covers lengths in (capacity / (k + 1), capacity / k], and each of its sequences holds exactly k pieces.
This requires no search and no knowledge of other pieces, so each shard of the corpus is packed independently.
The last class covers all smaller lengths and packs as many as fit.

On its own, this would leave about a fifth of all positions as padding. Each document is therefore first split into
as few pieces as possible, with lengths that nearly fill their slots in a sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlake.llm.arrays import (
    binary_array,
    byte_lengths,
    differs_from_previous,
    expand_counts,
    slices_by_size,
)
from demandlake.llm.columns import utf8_bytes
from demandlake.llm.tokens import TOKEN_ID_DTYPE, Encoder
from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize

_ENCODE_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing options.

    ``max_padding`` is the fraction of its slot that a piece may leave empty. At 1, only documents longer than
    ``capacity`` are split.
    """

    capacity: int = 4096
    n_classes: int = 32
    max_padding: float = 0.01
    shard_pieces: int = 4096

    def __post_init__(self):
        if (
            min(self.capacity, self.shard_pieces) < 1
            or self.n_classes < 2
            or not 0 <= self.max_padding <= 1
        ):
            raise ValueError(
                "need a positive capacity and shard_pieces, two or more classes and a share of padding"
            )

    def size_class(self, length):
        return np.minimum(self.capacity // length, self.n_classes)


def build_split_plans(settings: PackingSettings) -> list[tuple[int, ...]]:
    """For each length up to the capacity, compute the split with the fewest pieces that satisfy ``max_padding``.

    Ties are broken by maximizing the length of the shortest piece.
    """
    slot_sizes = {settings.capacity // k for k in range(1, settings.n_classes + 1)} - {
        0
    }
    plans = [()]
    for length in range(1, settings.capacity + 1):
        k = settings.capacity // length
        if k >= settings.n_classes or length >= (1 - settings.max_padding) * (
            settings.capacity // k
        ):
            plans.append((length,))
        else:
            candidates = (
                (slot_size, *plans[length - slot_size])
                for slot_size in slot_sizes
                if slot_size < length
            )
            plans.append(
                max(candidates, key=lambda plan: (-len(plan), min(plan), plan))
            )
    return plans


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    settings: PackingSettings = PackingSettings(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and split documents, returning ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per piece.

    ``by_word`` caches token ids per word; see ``Encoder`` for the tokenizers that support this.

    ``ids`` holds little-endian uint32 token ids, and each token of a document belongs to exactly one piece. A null or
    empty text encodes to just ``eos_id``; a very long one yields full sequences plus a remainder. Rows with a null or
    duplicate ``doc_id`` are split independently. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    plans = build_split_plans(settings)
    capacity = settings.capacity
    # Each worker process keeps its own copy of a broadcast between tasks, so later tasks reuse the cached words.
    word_cache = docs.sparkSession.sparkContext.broadcast({} if by_word else None)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, eos_id, word_cache.value)
            for row_slice in slices_by_size(
                byte_lengths(batch["text"]), _ENCODE_CHUNK_BYTES
            ):
                ids, doc_tokens = encoder.encode(batch["text"][row_slice])
                doc_plans = [
                    (capacity,) * (n // capacity) + plans[n % capacity]
                    for n in doc_tokens.tolist()
                ]
                lengths, (doc_indices, _) = np.concatenate(doc_plans), expand_counts(
                    np.array([len(plan) for plan in doc_plans])
                )
                pieces = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": np.cumsum(lengths)
                    - lengths
                    - (np.cumsum(doc_tokens) - doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(ids, lengths * TOKEN_ID_DTYPE.itemsize),
                }
                yield pa.record_batch(pieces)
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), utf8_bytes().alias("text")
    )
    return texts.mapInArrow(
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_harmonic_bins(lengths: np.ndarray, settings: PackingSettings) -> np.ndarray:
    """Assign each length to a bin. The last class and other classes' leftovers are packed first-fit decreasing."""
    size_classes = settings.size_class(lengths)
    bins, n_bins = np.full(len(lengths), -1), 0
    for k in range(1, settings.n_classes):
        members = np.flatnonzero(size_classes == k)
        n_full_bins = len(members) // k
        bins[members[: n_full_bins * k]] = n_bins + np.arange(n_full_bins).repeat(k)
        n_bins += n_full_bins

    unassigned = np.flatnonzero(bins < 0)
    remaining_capacity = np.full(len(unassigned), settings.capacity)
    for piece in unassigned[np.argsort(-lengths[unassigned], kind="stable")]:
        first_fit = np.argmax(remaining_capacity >= lengths[piece])
        remaining_capacity[first_fit] -= lengths[piece]
        bins[piece] = n_bins + first_fit
    return bins


def _pack_shard(shard: pa.Table, settings: PackingSettings) -> pa.Table:
    pieces = shard.sort_by("order")["piece"].combine_chunks()
    lengths = pieces.field("length").fill_null(0).to_numpy().astype(np.int64)
    if lengths.min() < 1 or lengths.max() > settings.capacity:
        raise ValueError(f"a piece's length must be from 1 to {settings.capacity}")
    bins = assign_harmonic_bins(lengths, settings)
    order = np.argsort(bins, kind="stable")
    shard_offsets = np.cumsum(lengths[order]) - lengths[order]
    offsets = shard_offsets - np.maximum.accumulate(
        shard_offsets * differs_from_previous(bins[order])
    )
    sequence_ids = (shard["shard"][0].as_py() << 32) + bins[order]
    return pa.table(
        {"piece": pieces.take(order), "sequence_id": sequence_ids, "offset": offsets}
    )


def _with_shard_order(materialized_pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Return each materialized ``piece`` with an ``order`` hash that determines its shard and its position within it.

    To avoid skew, a hash shared by more than ``shard_pieces`` rows is replaced with a hash of the file and row index.
    """
    file_metadata = materialized_pieces.metadataColumn("_metadata")
    hashed = materialized_pieces.select(
        F.xxhash64("doc_id", "start", "length", "doc_tokens").alias("order"),
        F.xxhash64(
            F.substring_index(file_metadata["file_name"], "-", 2),
            file_metadata["row_index"],
        ).alias("place"),
        F.struct("*").alias("piece"),
    )
    skewed_keys = materialize(
        hashed.groupBy("order").count().where(F.col("count") > shard_pieces)
    )
    if not skewed_keys.isEmpty():
        hashed = join_lookup(hashed, skewed_keys, ["order"], "left", salt_by="place")
        hashed = hashed.withColumn("order", F.nvl2("count", "place", "order"))
    return hashed.select("order", "piece")


def assign_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a gapless, zero-based ``offset``, replacing columns with those names.

    Pieces are partitioned into shards of about ``shard_pieces`` rows, and sorted within them, by a hash of ``doc_id``,
    ``start``, ``length`` and ``doc_tokens``, so the layout is independent of input partitioning and task retries.
    Other columns are passed through: drop ``ids`` first to shuffle only the layout. Duplicate rows are each packed.
    A null or out-of-range length raises an error. Empty input returns an empty DataFrame.

    If more than ``shard_pieces`` rows share all four values, as with a null or heavily duplicated id, they are spread
    across all shards. Only then does the layout depend on input partitioning; it remains stable across task retries.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    shard_id = F.pmod("order", F.lit(pieces.count() // settings.shard_pieces + 1))
    output_schema = (
        StructType()
        .add("piece", pieces.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        _with_shard_order(pieces, settings.shard_pieces)
        .withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, settings), output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return ``capacity``, or ``n_tokens`` if it is a power of two, since such sequences can be batched unpadded."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def build_sequences(
    packed: DataFrame, pad_id: int, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, padded ``ids``, ``n_tokens`` and the pieces' start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_pad_tokens = (
        padded_length(F.col("n_tokens"), settings.capacity) - F.col("n_tokens")
    ).cast("int")
    padding = F.substring(
        F.lit(np.full(settings.capacity, pad_id, TOKEN_ID_DTYPE).tobytes()),
        1,
        n_pad_tokens * TOKEN_ID_DTYPE.itemsize,
    )
    ids = F.concat(
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ),
        padding,
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
