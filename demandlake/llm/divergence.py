"""Measure vocabulary divergence between sources of the same language, and find the terms that drive it.

Comparing two sources requires a sum over the whole vocabulary, but most terms are rare, with a count of 0 or 1 in
most sources. The vocabulary is therefore sorted by its counts so that equal counts are adjacent, and each source's
column is run-length encoded. A pair of sources then needs one distance per overlap of two runs, weighted by its length.

The sorted vocabulary is partitioned into blocks and the sources into tiles. Each task compares two tiles over one
block, regardless of the size of a language or source. All calculations use integer arithmetic.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandlake.functions.exact import integer_divide
from demandlake.llm import run_lengths
from demandlake.llm.arrays import (
    binary_array,
    build_translation_table,
    byte_lengths,
    factorize,
    differs_from_previous,
    flatten_bytes,
    slices_by_size,
    split_words,
)
from demandlake.llm.columns import utf8_bytes
from demandlake.operators.joins import join_lookup, repartition_across_cores
from demandlake.scratch import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200

# Fixed-point scale: shares are expressed in parts per billion.
SCALE = 1_000_000_000

BLOCK_TERMS = 10_000
TILE_SOURCES = 64

GROUP = ["lang", "source"]

_COUNT_CHUNK_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 64
_LETTER_TABLE = np.frombuffer(build_translation_table(rb"[a-z\x80-\xff]"), np.uint8)

_INT64_LIST_TYPE = pa.list_(pa.int64())
_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(["lang", "block", "source"], pa.binary())
    | {"ends": _INT64_LIST_TYPE, "counts": _INT64_LIST_TYPE}
)
_SUMS_SCHEMA = pa.schema(
    {
        "lang": pa.binary(),
        "source": pa.binary(),
        "item": pa.binary(),
        "value": pa.int64(),
    }
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per group, processing a few megabytes of text at a time."""
    for batch in batches:
        for chunk in slices_by_size(
            byte_lengths(batch["text"]) + _ROW_OVERHEAD_BYTES, _COUNT_CHUNK_BYTES
        ):
            docs = batch[chunk]
            data, offsets = flatten_bytes(docs["text"])
            doc_idx, term_idx, terms = split_words(
                binary_array(_LETTER_TABLE[data], np.diff(offsets))
            )
            group_ids = factorize(
                factorize(docs["lang"]) * len(docs) + factorize(docs["source"])
            )
            occurrences = np.sort(
                (group_ids[doc_idx] * len(terms) + term_idx) * len(docs) + doc_idx
            )
            starts = np.flatnonzero(differs_from_previous(occurrences // len(docs)))
            group_term_key, first_doc = np.divmod(occurrences[starts], len(docs))
            yield pa.record_batch(
                {
                    "lang": docs["lang"].take(first_doc),
                    "source": docs["source"].take(first_doc),
                    "term": terms.take(group_term_key % max(len(terms), 1)).cast(
                        pa.binary()
                    ),
                    "count": np.diff(starts, append=len(occurrences)),
                    "n_docs": np.add.reduceat(
                        differs_from_previous(occurrences), starts, dtype=np.int64
                    ),
                }
            )


def _build_vocabulary(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each language's retained terms with their ``total`` count and ``profile`` (non-zero counts by source)."""
    return (
        docs.mapInArrow(
            _count_terms,
            "lang binary, source binary, term binary, count long, n_docs long",
        )
        .groupBy(*GROUP, "term")
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
        .repartition("lang", "term")
        .groupBy("lang", "term")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("count").alias("total"),
            F.sort_array(F.collect_list(F.struct("source", "count"))).alias("profile"),
        )
        .where(F.col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def _compute_group_masses(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the add-one smoothed total count (``mass``) per group and language, including groups with no terms."""
    term_counts = vocabulary.select(
        "lang", F.posexplode("profile").alias("place", "cell")
    ).selectExpr("lang", "cell.source", "cell.count", "int(place = 0) AS first_uses")
    lang_window = Window.partitionBy("lang")
    n_terms = F.sum("first_uses").over(lang_window)
    return (
        term_counts.union(docs.select(*GROUP, F.lit(0), F.lit(0)))
        .groupBy(*GROUP)
        .agg(F.sum("count").alias("count"), F.sum("first_uses").alias("first_uses"))
        .select(
            *GROUP,
            (F.col("count") + n_terms).alias("mass"),
            (F.sum("count").over(lang_window) + n_terms).alias("language_mass"),
            F.count("*").over(lang_window).alias("n_sources"),
        )
    )


def _encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
    entries = block["profile"].flatten()
    term_idx = pc.list_parent_indices(block["profile"]).to_numpy()
    sources = entries.field("source").dictionary_encode()
    counts = entries.field("count").to_numpy()
    source_idx = sources.indices.to_numpy()
    runs = []
    for entry_idx in np.split(
        np.argsort(source_idx, kind="stable"), np.cumsum(np.bincount(source_idx))[:-1]
    ):
        column = np.zeros(len(block), np.int64)
        column[term_idx[entry_idx]] = counts[entry_idx]
        runs.append(run_lengths.encode(column))
    block_key = block.select(["lang", "term"]).take(np.zeros(len(runs), np.int64))
    return pa.record_batch(
        [*block_key.columns, sources.dictionary, *map(list, zip(*runs))], _RUNS_SCHEMA
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_terms: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            differs_from_previous(factorize(batch["lang"]))
        ).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            for block_start in range(start, end, block_terms):
                yield _encode_block(
                    batch[block_start : min(block_start + block_terms, end)]
                )


def run_length_encode(
    vocabulary: DataFrame, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Sort terms by profile and return the run ``ends`` and ``counts`` for each source in each block.

    Each block is keyed by its first term. The result is materialized because block boundaries depend on the range
    partitioner's sampling.
    """
    sort_cols = ["lang", "profile", "term"]
    sorted_terms = (
        vocabulary.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return materialize(
        sorted_terms.mapInArrow(
            partial(_encode_blocks, block_terms=block_terms),
            from_arrow_schema(_RUNS_SCHEMA),
        )
    )


def _smoothed_run_shares(counts: np.ndarray, mass: int) -> np.ndarray:
    """Compute ``_smoothed_share`` for an array. Python ints avoid overflow and are cheap with few distinct counts."""
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    return np.array(
        [1 + SCALE * (count + 1) // mass for count in unique_counts.tolist()], np.int64
    )[inverse]


def _compare_tiles(columns: pa.Table) -> pa.Table:
    """Compute one block's distances, in both directions, for source pairs across two tiles or within one tile."""
    lang = columns["lang"][0].as_py()
    sources = columns["source"].to_pylist()
    tiles = columns["tile"].to_pylist()
    is_same_tile = columns["low_tile"][0] == columns["high_tile"][0]
    ends = [column.values.to_numpy() for column in columns["ends"]]
    counts = [column.values.to_numpy() for column in columns["counts"]]
    shares = list(map(_smoothed_run_shares, counts, columns["mass"].to_pylist()))
    partial_sums = []
    for a, b in combinations(range(len(sources)), 2):
        if is_same_tile or tiles[a] != tiles[b]:
            runs_a, runs_b, lengths = run_lengths.intersect_runs(ends[a], ends[b])
            p, q = shares[a][runs_a], shares[b][runs_b]
            squared_diffs = (p - q) ** 2
            partial_sums.append(
                (lang, sources[a], sources[b], (squared_diffs // q) @ lengths)
            )
            partial_sums.append(
                (lang, sources[b], sources[a], (squared_diffs // p) @ lengths)
            )
    return (
        pa.table(list(map(list, zip(*partial_sums))), _SUMS_SCHEMA)
        if partial_sums
        else _SUMS_SCHEMA.empty_table()
    )


def _compute_pairwise_distances(
    columns: DataFrame, groups: DataFrame, tile_sources: int
) -> DataFrame:
    # Add an empty block per language so that its sources are paired even if its vocabulary is empty.
    blocks = (
        columns.select("lang", "block", F.element_at("ends", -1).alias("width"))
        .union(groups.select("lang", F.lit(b""), F.lit(0)))
        .distinct()
    )
    n_tiles = F.ceil(F.col("n_sources") / tile_sources)
    n_default_runs = (F.col("width") > 0).cast("int")
    tiled_runs = (
        join_lookup(blocks, groups, ["lang"], salt_by="block")
        .join(columns, [*GROUP, "block"], "left")
        .withColumn("ends", F.coalesce("ends", F.array_repeat("width", n_default_runs)))
        .withColumn(
            "counts", F.coalesce("counts", F.array_repeat(F.lit(0), n_default_runs))
        )
        .withColumn("tile", F.pmod(F.xxhash64("source"), n_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
    )
    partition_cols = ["lang", "block", "low_tile", "high_tile"]
    return (
        repartition_across_cores(
            tiled_runs.select(
                *partition_cols, "source", "tile", "mass", "ends", "counts"
            ),
            *partition_cols,
        )
        .groupBy(*partition_cols)
        .applyInArrow(_compare_tiles, from_arrow_schema(_SUMS_SCHEMA))
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def _smoothed_share(count: str, mass: str) -> Column:
    """Return the add-one smoothed relative frequency in parts per billion, plus one so that it is never 0."""
    return 1 + integer_divide(
        (F.col(count) + 1).cast("decimal(20, 0)") * SCALE, F.col(mass)
    )


def _find_overrepresented_terms(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    term_counts = vocabulary.select("lang", "term", "total", F.inline("profile"))
    return (
        join_lookup(term_counts, groups, GROUP, salt_by="term")
        .withColumns(
            {
                "p": _smoothed_share("count", "mass"),
                "q": _smoothed_share("total", "language_mass"),
            }
        )
        .where("p > q")
        .selectExpr(*GROUP, "term AS item", "(p - q) * (p - q) div q AS value")
    )


def _rank_within_group(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    block_terms: int = BLOCK_TERMS,
    tile_sources: int = TILE_SOURCES,
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Terms are runs of lower-cased ASCII letters and non-ASCII characters. A language's vocabulary holds the terms found
    in at least ``min_documents`` of its documents. Given a term's smoothed share p in the source, its chi-squared
    distance to a share q is ``(p - q) ** 2 // q``. Part ``pair`` sums this over the vocabulary against each other
    source of the language. Part ``term`` lists the ``top_terms`` that occur in the source and are overrepresented
    relative to its language, ranked by the same distance.

    A null text, language or source is treated as empty, texts are never truncated, and rows are not deduplicated.
    A source with no terms still gets its pairs, with value 0 if its language's vocabulary is empty. Rows are ranked by
    descending value, with ties broken by the item's UTF-8 bytes. Other columns are ignored, and empty input returns an
    empty result. ``block_terms`` and ``tile_sources`` control task size and never affect the result.
    """
    if min(block_terms, tile_sources) < 1:
        raise ValueError("block_terms and tile_sources must be at least 1")
    docs = docs.select([utf8_bytes(name).alias(name) for name in (*GROUP, "text")])
    vocabulary = materialize(_build_vocabulary(docs, min_documents))
    groups = materialize(_compute_group_masses(docs, vocabulary))
    pairs = _compute_pairwise_distances(
        run_length_encode(vocabulary, block_terms), groups, tile_sources
    )
    # A constant rank limit lets Spark apply the per-group top-k in each task, before the shuffle.
    terms = _rank_within_group(
        _find_overrepresented_terms(vocabulary, groups), "term"
    ).where(F.col("rank") <= top_terms)
    report = _rank_within_group(pairs, "pair").union(terms)
    return report.withColumns(
        {name: F.col(name).cast("string") for name in (*GROUP, "item")}
    )
