"""Exact substring deduplication: remove every long string that occurs more than once in a corpus.

A single suffix array would be many times the size of the corpus, so the suffixes are partitioned first:

1. Split texts into pieces such that identical windows share an anchor (see ``anchors``). Only positions are
   shuffled, and pieces whose anchor occurs nowhere else are filtered out.
2. Fetch the bytes of the remaining pieces and group them by anchor into small shards. Sort each shard's suffixes by
   bucket-pointer refinement (see ``suffix_sort``) and compare adjacent suffixes to find the spans to remove.
3. Spread hot anchors, which have too many pieces for one shard, across several shards instead of sorting them.
   Each shard deduplicates its pieces and splits them again using longer anchors. Content shared by near duplicates
   then forms identical pieces, which are deduplicated immediately. Repeat from step 2 until no hot anchors remain.

Hashes are used only for partitioning; removal is always based on a byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlake.llm.anchors import split_anchored_pieces
from demandlake.llm.arrays import factorize, flatten_bytes, slices_by_size
from demandlake.llm.columns import (
    CHUNK_BYTES,
    document_key,
    map_text_chunks,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from demandlake.llm.salting import group_totals, explode_salts, add_salt
from demandlake.llm.suffix_sort import mark_repeated_windows
from demandlake.scratch import CheckpointChain, materialize
from demandlake.session import default_setting

MIN_BYTES = 400
SHARD_PIECES = 512

# Short enough to catch passages of over fifty typical words, but longer than a sentence that texts share by chance.
PASSAGE_BYTES = 250

# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each time a hot anchor's pieces are split again, the number of candidate grams per window shrinks by this factor.
_REFINEMENT_FACTOR = 7

_PIECE_LOCATION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "size": pa.int64(),
        "anchor": pa.int64(),
        "weight": pa.int64(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_bytes": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
        "n_passage_bytes": pa.int64(),
    }
)


def _compressed_text() -> Column:
    """Compress the text with zstandard.

    Full texts go through two shuffles, and zstandard output is about half the size of Spark's own codec's.
    """

    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()),
            pa.binary(),
        )

    return map_text_chunks(compress, pa.binary(), utf8_bytes())


def _decompress_chunks(compressed: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Decompress a batch in chunks, yielding each chunk's row slice and texts."""
    frames = compressed.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    for rows in slices_by_size(
        np.array([zstandard.frame_content_size(frame) for frame in frames]), CHUNK_BYTES
    ):
        yield rows, [decompress(frame) for frame in frames[rows]]


def _extract_substrings(
    texts: list[bytes], text_indices: np.ndarray, start: np.ndarray, size: np.ndarray
) -> pa.Array:
    locations = zip(text_indices.tolist(), start.tolist(), (start + size).tolist())
    return pa.array(
        [texts[text_index][low:high] for text_index, low, high in locations],
        pa.binary(),
    )


def _locate_pieces(texts: pa.Array, length: int, n_grams: int) -> pa.Array:
    pieces = split_anchored_pieces(*flatten_bytes(texts), length, n_grams)
    locations = pa.StructArray.from_arrays(
        [pieces[field.name] for field in _PIECE_LOCATION_TYPE],
        fields=list(_PIECE_LOCATION_TYPE),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pieces["text"], np.arange(len(texts) + 1)), locations
    )


def _is_covered_by_spans(places: pa.Array, spans: pa.Array) -> pa.Array:
    """Return whether each piece location in ``places`` is fully covered by its row's sorted spans."""

    def flatten_intervals(intervals: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts = (
            pc.list_parent_indices(intervals).to_numpy() << 32
        ) + intervals.flatten().field("start").to_numpy()
        return starts, starts + intervals.flatten().field("size").to_numpy()

    (piece_starts, piece_ends), (span_starts, span_ends) = flatten_intervals(
        places
    ), flatten_intervals(spans)
    running_max_end = np.maximum.accumulate(np.append(-1, span_ends))
    run_start_indices = np.flatnonzero(span_starts > running_max_end[:-1])
    run_ends = running_max_end[np.append(run_start_indices, len(span_starts))]
    is_covered = (
        piece_ends
        <= run_ends[
            np.searchsorted(span_starts[run_start_indices], piece_starts, side="right")
        ]
    )
    return pa.ListArray.from_arrays(
        pc.subtract(places.offsets, places.offsets[0]), is_covered
    )


def _find_candidate_pieces(
    pieces: DataFrame, is_unresolved: Column
) -> tuple[DataFrame, int]:
    """Return the pieces that may share a repeat with an unresolved piece, and their approximate count.

    ``pieces`` must be materialized. The added ``crowd`` column holds the total weight of each piece's anchor.
    """
    pieces = add_salt(pieces, "doc", "start")
    aggregations = [
        F.sum("weight").alias("crowd"),
        F.bool_or(is_unresolved).alias("matters"),
    ]
    anchor_totals = (
        group_totals(pieces, ["anchor"], *aggregations)
        .where("crowd > 1 AND matters")
        .drop("matters")
    )
    # Materialize after exploding the salts so that Spark picks the join strategy from the actual size.
    anchor_totals = materialize(
        explode_salts(
            anchor_totals.withColumn("share", F.col("crowd") / F.bit_count("salts"))
        )
    )
    n_pieces = round(anchor_totals.agg(F.sum("share")).first()[0] or 0)
    return (
        pieces.join(anchor_totals, ["anchor", "salt"]).drop("salt", "share"),
        n_pieces,
    )


def _with_piece_bytes(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each piece's ``bytes``. Duplicate rows are read once, and their pieces are flagged as ``copied``."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _decompress_chunks(batch["packed"]):
                locations = batch["places"][rows]
                text_indices = pc.list_parent_indices(locations).to_numpy()
                pieces = pa.RecordBatch.from_struct_array(locations.flatten())
                content = _extract_substrings(
                    texts,
                    text_indices,
                    pieces["start"].to_numpy(),
                    pieces["size"].to_numpy(),
                )
                doc_fields = batch[rows].select(["doc", "copied"]).take(text_indices)
                yield pa.record_batch(
                    [*doc_fields.columns, *pieces.columns, content], schema.names
                )

    location = F.struct(*_PIECE_LOCATION_TYPE.names, "crowd")
    locations_by_doc = places.groupBy("doc").agg(
        F.collect_set(location).alias("places"), F.count("*").alias("n_places")
    )
    texts = docs.select(
        document_key().alias("doc"), _compressed_text().alias("packed")
    ).dropDuplicates(["doc"])
    joined = texts.join(locations_by_doc, "doc").withColumn(
        "copied", F.col("n_places") > F.size("places")
    )
    schema = joined.select(
        "doc", "copied", F.inline("places"), F.col("packed").alias("bytes")
    ).schema
    return joined.mapInArrow(extract_pieces, schema.toNullable())


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return all exact duplicate pieces, and one piece per distinct content, flagged as ``copied`` if duplicated."""
    content_codes = factorize(pieces["bytes"])
    is_duplicate = (np.bincount(content_codes)[content_codes] > 1) | pieces[
        "copied"
    ].to_numpy(zero_copy_only=False)
    pieces = pieces.drop_columns("copied").append_column(
        "copied", pa.array(is_duplicate)
    )
    return pieces.filter(is_duplicate), pieces.take(
        np.unique(content_codes, return_index=True)[1]
    )


def _find_spans_by_suffix_sort(pieces: pa.RecordBatch, length: int) -> pa.Table:
    """Return the spans covering repeated windows in these pieces, skipping anchors with only ``copied`` pieces."""
    unresolved_anchors = pieces["anchor"].filter(pc.invert(pieces["copied"]))
    pieces = pieces.filter(pc.is_in(pieces["anchor"], unresolved_anchors))
    data, offsets = flatten_bytes(pieces["bytes"])
    has_window = np.arange(length, len(data) + length) <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    boundaries = np.flatnonzero(
        np.diff(
            mark_repeated_windows(data, has_window, length), prepend=False, append=False
        )
    )
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    start = (
        pieces["start"].to_numpy()[piece_indices] + run_starts - offsets[piece_indices]
    )
    return pa.table(
        {
            "doc": pieces["doc"].take(piece_indices),
            "start": start,
            "size": run_ends - run_starts + length - 1,
        }
    )


def _refine_pieces(
    pieces: pa.RecordBatch, length: int, n_grams: int
) -> tuple[pa.Table, pa.Table]:
    """Split pieces further, returning the distinct refined pieces and one span per run of newly found duplicates."""
    refined = split_anchored_pieces(*flatten_bytes(pieces["bytes"]), length, n_grams)
    parent_indices = refined.pop("text")
    refined["bytes"] = _extract_substrings(
        pieces["bytes"].to_pylist(), parent_indices, refined["start"], refined["size"]
    )
    refined["start"] += pieces["start"].to_numpy()[parent_indices]
    doc_keys = pieces["doc"].take(parent_indices)
    content_codes = factorize(refined["bytes"])
    already_reported = pieces["copied"].to_numpy(zero_copy_only=False)[parent_indices]
    is_duplicate = already_reported | (np.bincount(content_codes)[content_codes] > 1)
    distinct = pa.table({"doc": doc_keys, "copied": is_duplicate, **refined}).take(
        np.unique(content_codes, return_index=True)[1]
    )

    run_labels = np.where(is_duplicate & ~already_reported, parent_indices, -1)
    first_in_run = np.flatnonzero(
        (run_labels >= 0) & (np.diff(run_labels, prepend=-1) != 0)
    )
    last_in_run = np.flatnonzero(
        (run_labels >= 0) & (np.diff(run_labels, append=-1) != 0)
    )
    start = refined["start"][first_in_run]
    end = refined["start"][last_in_run] + refined["size"][last_in_run]
    return distinct, pa.table(
        {"doc": doc_keys.take(first_in_run), "start": start, "size": end - start}
    )


def _resolve_or_refine_pieces(
    pieces: DataFrame, n_pieces: int, length: int, n_grams: int, shard_pieces: int
) -> DataFrame:
    """Return the repeated spans (null ``bytes``) and the refined pieces of hot anchors (non-null ``bytes``)."""

    def process_shard(shard: pa.Table) -> pa.Table:
        duplicates, distinct = _deduplicate_pieces(
            shard.combine_chunks().to_batches()[0]
        )
        has_hot_anchor = distinct["crowd"].to_numpy() > shard_pieces
        results = [
            *_refine_pieces(distinct.filter(has_hot_anchor), length, n_grams),
            _find_spans_by_suffix_sort(distinct.filter(~has_hot_anchor), length),
            pa.table(duplicates.select(["doc", "start", "size"])),
        ]
        return pa.concat_tables(results, promote_options="default")

    anchor_salt = F.pmod(
        F.xxhash64("doc", "start"), F.ceil(F.col("crowd") / shard_pieces)
    )
    shard_hash = F.xxhash64("anchor", anchor_salt)
    sharded = pieces.withColumn(
        "shard", F.pmod(shard_hash, F.lit(n_pieces // shard_pieces + 1))
    )
    schema = pieces.select(
        "doc", "copied", *_PIECE_LOCATION_TYPE.names, "bytes"
    ).schema.toNullable()
    return sharded.groupBy("shard").applyInArrow(process_shard, schema)


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "size", "length"))).alias("spans")
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, shard_pieces: int, longer: DataFrame | None = None
) -> DataFrame:
    """Return spans (``doc``, ``start``, ``size``, ``length``) that cover exactly the repeated windows.

    Spans may overlap. If ``longer`` holds the spans from a search with a longer window, the two sets together give
    that coverage. Pieces covered by ``longer`` are removed anyway, so they are fetched and sorted only as potential
    matches for other pieces.
    """
    n_grams = length - length // 4
    locations = map_text_chunks(
        partial(_locate_pieces, length=length, n_grams=n_grams),
        pa.list_(_PIECE_LOCATION_TYPE),
        utf8_bytes(),
    )
    locations_by_doc = docs.select(
        document_key().alias("doc"), locations.alias("places")
    )
    is_covered = F.lit(False)
    if longer is not None:
        locations_by_doc = locations_by_doc.join(
            _collect_spans_by_document(longer).hint("merge"), "doc", "left"
        )
        locations_by_doc = locations_by_doc.withColumn(
            "covered",
            F.arrow_udf(_is_covered_by_spans, "array<boolean>")("places", "spans"),
        )
        is_covered = F.expr("covered[number]")
    exploded = locations_by_doc.select(
        "*", F.posexplode_outer("places").alias("number", "place")
    ).where("number IS NOT NULL")
    locations = materialize(
        exploded.select("doc", "place.*", is_covered.alias("covered"))
    )
    locations, n_pieces = _find_candidate_pieces(locations, ~F.col("covered"))
    pieces = _with_piece_bytes(locations, docs)
    spans = []
    while True:
        n_grams = -(-n_grams // _REFINEMENT_FACTOR)
        shard_results = materialize(
            _resolve_or_refine_pieces(pieces, n_pieces, length, n_grams, shard_pieces)
        )
        spans.append(
            shard_results.where("anchor IS NULL").select("doc", "start", "size")
        )
        refined = shard_results.where("anchor IS NOT NULL")
        if refined.count() == 0:
            return reduce(DataFrame.union, spans).withColumn("length", F.lit(length))
        pieces, n_pieces = _find_candidate_pieces(refined, F.lit(True))


def _split_on_spans(
    text: bytes, spans: list[dict], length: int
) -> tuple[list[dict], list[bytes]]:
    """Merge the sorted spans with a window of at least ``length``; return them and the remaining parts of the text."""
    merged_spans = []
    for start, end in (
        (span["start"], span["start"] + span["size"])
        for span in spans
        if span["length"] >= length
    ):
        if merged_spans and start <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], end)
        else:
            merged_spans.append({"start": start, "end": end})
    boundaries = [
        0,
        *(offset for span in merged_spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    return merged_spans, [
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def _join_text_parts(parts: list[bytes]) -> str:
    """Decode and join the parts, dropping partial characters and inserting a space where two words would merge."""
    joined = []
    for part in filter(None, (part.decode(errors="ignore") for part in parts)):
        needs_space = joined and not joined[-1][-1].isspace() and not part[0].isspace()
        joined.append(f" {part}" if needs_space else part)
    return "".join(joined)


def _build_removal_result(
    text: bytes, spans: list[dict] | None, min_bytes: int, passage_bytes: int
) -> dict:
    """Build a text's removal result for both length thresholds. The ``text`` field is None if there are no spans."""
    (removed_spans, kept_parts), (_, readable_parts) = (
        _split_on_spans(text, spans or [], length)
        for length in (min_bytes, passage_bytes)
    )
    return {
        "text": _join_text_parts(readable_parts) if spans else None,
        "n_bytes": len(text),
        "removed_spans": removed_spans,
        "kept_bytes": b"".join(kept_parts),
        "n_passage_bytes": len(text) - sum(map(len, readable_parts)),
    }


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_pieces: int = SHARD_PIECES,
    passage_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    Matching uses the input's UTF-8 bytes, and all occurrences are removed, including overlapping ones. Each row of
    ``docs`` is returned with ``n_bytes`` (original size), ``removed_spans`` (maximal, end exclusive) and
    ``kept_bytes`` (the exact remaining bytes).

    ``text`` becomes a readable version with ``n_passage_bytes`` removed: partial characters are dropped, and spaces
    are inserted to keep words apart. If ``passage_bytes`` is set, ``text`` uses that threshold instead, at the cost
    of one more search.

    The new columns overwrite any with the same name. Null text is treated and returned as empty, and long texts are
    never truncated. Duplicate rows count as repeats of each other; rows with a null or shared ``doc_id`` are each
    evaluated on their own text. Empty input gives empty output. ``shard_pieces`` caps the number of pieces sorted
    per anchor, which bounds memory and never changes the result.
    """
    passage_bytes = passage_bytes or min_bytes
    if min(min_bytes, passage_bytes, shard_pieces) < 2:
        raise ValueError("min_bytes, passage_bytes and shard_pieces must be at least 2")
    doc_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("doc", "spans", "outcome")
    )
    span_dfs = []
    with default_setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        for length in sorted({min_bytes, passage_bytes}, reverse=True):
            span_dfs.append(
                CheckpointChain(docs.sparkSession).store(
                    partial(_find_repeated_spans, docs, length, shard_pieces, *span_dfs)
                )
            )
    spans_by_doc = (
        _collect_spans_by_document(reduce(DataFrame.union, span_dfs))
        .toDF(doc_col, spans_col)
        .hint("merge")
    )

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        build_result = partial(
            _build_removal_result, min_bytes=min_bytes, passage_bytes=passage_bytes
        )
        for compressed, span_lists in batches:
            for rows, texts in _decompress_chunks(compressed):
                yield pa.array(
                    list(map(build_result, texts, span_lists[rows].to_pylist())),
                    _REMOVAL_RESULT_TYPE,
                )

    # Mark as nondeterministic so that a downstream filter on the text doesn't make Spark evaluate the UDF twice.
    remove_spans_udf = F.arrow_udf(
        remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    cleaned = (
        docs.withColumns({doc_col: document_key(), "text": _compressed_text()})
        .join(spans_by_doc, doc_col, "left")
        .withColumn(result_col, remove_spans_udf("text", spans_col))
        .withColumn(
            "text",
            F.coalesce(
                f"{result_col}.text", F.col(f"{result_col}.kept_bytes").cast("string")
            ),
        )
    )
    return with_struct_fields(cleaned, F.col(result_col).dropFields("text")).drop(
        doc_col, spans_col, result_col
    )
