"""Record-level integrity audits of WARC archive replicas using Merkle trees.

An archive's leaves are the SHA-256 hashes of its records. Records that start in the same offset range are hashed into
a node, consecutive ranges into a parent node, and so on up to the root. Ranges are fixed, so the trees of two replicas
stay aligned even when records are missing. Trees are much smaller than the archives: each site can build its own, and
only the trees need to be transferred. The audit compares the roots and descends only into nodes that differ.
"""

import hashlib
import io
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from demandlake.llm.columns import with_struct_fields
from demandlake.llm.warc import ArchiveReader, Record, open_archive
from demandlake.scratch import materialize

# Domain separation prefixes prevent a leaf from being mistaken for an internal node (RFC 6962).
_LEAF, _NODE = b"\0", b"\1"

_TREE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "level": pa.int32(),
        "position": pa.int64(),
        "parent": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "target_uri": pa.string(),
        "sound": pa.bool_(),
    }
)
_TREE_KEYS = ["replica", "archive"]
_SPLIT_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "nodes": pa.list_(pa.struct(list(_TREE_SCHEMA)[len(_TREE_KEYS) :])),
    }
)

SPLIT_BYTES = 32 << 20


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: records at level 0, ranges of ``range_bytes`` at level 1, and the root at ``height``."""

    range_bytes: int = 64 << 10
    fan_out: int = 128
    height: int = 3

    def __post_init__(self):
        if min(self.range_bytes, self.fan_out, self.height) < 1:
            raise ValueError("range_bytes, fan_out and height must be positive")

    def parent(self, level: int, position: int) -> int:
        if level + 1 >= self.height:
            return 0
        return position // (self.fan_out if level else self.range_bytes)

    def branch_bytes(self) -> int:
        """Return the size of the offset range covered by one child of the root."""
        return (
            self.range_bytes * self.fan_out ** (self.height - 2)
            if self.height > 1
            else 1
        )


def _build_node(
    shape: TreeShape, level: int, position: int, chunks: Iterable[bytes], **extra_fields
) -> dict:
    hasher = hashlib.sha256(_NODE if level else _LEAF)
    for chunk in chunks:
        hasher.update(chunk)
    location = {
        "level": level,
        "position": position,
        "parent": shape.parent(level, position),
    }
    return {**location, "digest": hasher.digest(), **extra_fields}


def _build_parent_node(
    shape: TreeShape, level: int, position: int, children: list[dict]
) -> dict:
    chunks = (
        struct.pack(">q", child["position"]) + child["digest"] for child in children
    )
    length = sum(child["length"] for child in children)
    all_valid = all(child["sound"] for child in children)
    return _build_node(shape, level, position, chunks, length=length, sound=all_valid)


def _build_levels(
    archive: ArchiveReader, start: int, stop: int, shape: TreeShape
) -> list[list[dict]]:
    """Build the nodes of each level below the root for the records that begin in ``[start, stop)``."""

    def build_leaf(record: Record) -> dict:
        chunks = archive.chunks(record.offset, record.offset + record.length)
        uri = record.fields and record.fields.get("warc-target-uri")
        return _build_node(
            shape,
            0,
            record.offset,
            chunks,
            length=record.length,
            target_uri=uri,
            sound=record.is_sound(),
        )

    levels = [list(map(build_leaf, archive.records(start, stop)))]
    for level in range(1, shape.height):
        nodes_by_parent = groupby(levels[-1], lambda node: node["parent"])
        levels.append(
            [
                _build_parent_node(shape, level, parent, list(children))
                for parent, children in nodes_by_parent
            ]
        )
    return levels


def _build_tree(content: bytes, shape: TreeShape) -> list[dict]:
    levels = _build_levels(ArchiveReader(io.BytesIO(content)), 0, len(content), shape)
    return [*chain(*levels), _build_parent_node(shape, shape.height, 0, levels[-1])]


def build_merkle_trees(
    archives: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return all tree nodes for each row of ``replica``, ``archive`` and ``content``, without shuffling the content.

    A record's ``position`` is its offset, and an unreadable byte range becomes one leaf with ``sound`` false. Empty
    content has only a root. Null content has no tree, like a missing file. Null names are treated as empty strings.
    """

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_key, content in zip(
                batch.select(_TREE_KEYS).to_pylist(), batch["content"]
            ):
                yield pa.RecordBatch.from_pylist(
                    [tree_key | node for node in _build_tree(content.as_py(), shape)],
                    _TREE_SCHEMA,
                )

    key_cols = [F.coalesce(name, F.lit("")).alias(name) for name in _TREE_KEYS]
    return (
        archives.select(*key_cols, "content")
        .where("content IS NOT NULL")
        .mapInArrow(build_tree_batches, from_arrow_schema(_TREE_SCHEMA))
    )


def _hash_split(
    path: str, low: int, high: int, start: int | None, shape: TreeShape
) -> dict:
    """Return a split's nodes and the start and end offsets of its records. If ``start`` is None, it is guessed."""
    with open_archive(path) as archive:
        if archive.size < high:
            raise OSError(f"{path} has shrunk since it was listed")
        if start is None:
            first_record = archive.first_record(low, high)
            start = first_record.offset if first_record else high
        levels = _build_levels(archive, start, high, shape)
    byte_range = (
        {"start": start, "end": start + sum(leaf["length"] for leaf in levels[0])}
        if levels[0]
        else {}
    )
    return {**byte_range, "nodes": list(chain(*levels))}


def _hash_splits(splits: DataFrame, shape: TreeShape) -> DataFrame:
    """Hash materialized splits, about one per task. Their rows are so small that Spark would otherwise use one task."""

    def hash_split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield pa.array([_hash_split(**split, shape=shape)], _SPLIT_TYPE)

    hashed = F.arrow_udf(hash_split_batches, from_arrow_type(_SPLIT_TYPE))(
        F.struct("path", "low", "high", "start")
    )
    return with_struct_fields(
        splits.repartition(max(1, splits.count()), "path", "low"), hashed
    )


def _find_misaligned_splits(hashed_splits: DataFrame) -> DataFrame:
    """Return the splits that don't start where the preceding ones ended, with ``start`` corrected to that offset."""
    preceding_window = (
        Window.partitionBy(*_TREE_KEYS, "path")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hashed_splits.withColumn(
            "due",
            F.coalesce(
                F.last("end", ignorenulls=True).over(preceding_window), F.lit(0)
            ),
        )
        .where("NOT start <=> if(due < high, due, NULL)")
        .select(*_TREE_KEYS, "path", "low", "high", F.col("due").alias("start"))
    )


def build_file_merkle_trees(
    files: DataFrame, shape: TreeShape = TreeShape(), split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Build the same nodes as ``build_merkle_trees`` for Arrow-accessible files of any size from ``read_replicas``.

    Each task hashes ``split_bytes`` of a file, rounded up to whole branches. It has to guess its first record
    boundary, which can go wrong on corrupt data or a nested archive. Split boundaries are therefore compared, and
    misaligned splits are reread from the correct offset.

    Rows are deduplicated, null names become empty strings, and rows without a path or length are skipped. Other
    columns are ignored, and empty input returns no rows. A file that has shrunk since it was listed raises an error.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")

    def build_root(branches: pa.Table) -> pa.Table:
        children = branches.sort_by("position").to_pylist()
        tree_key = {name: children[0][name] for name in _TREE_KEYS}
        return pa.Table.from_pylist(
            [tree_key | _build_parent_node(shape, shape.height, 0, children)],
            _TREE_SCHEMA,
        )

    aligned_split_bytes = F.lit(
        -(-split_bytes // shape.branch_bytes()) * shape.branch_bytes()
    )
    splits = (
        files.select(*_TREE_KEYS, "path", "length")
        .where("path IS NOT NULL AND length > 0")
        .fillna("", _TREE_KEYS)
        .distinct()
        .withColumn(
            "low",
            F.explode(F.sequence(F.lit(0), F.col("length") - 1, aligned_split_bytes)),
        )
        .withColumns(
            {
                "high": F.least(F.col("low") + aligned_split_bytes, "length"),
                "start": F.expr("if(low = 0, low, NULL)"),
            }
        )
        .drop("length")
    )
    hashed_splits = materialize(_hash_splits(materialize(splits), shape))
    while not (
        misaligned := materialize(_find_misaligned_splits(hashed_splits))
    ).isEmpty():
        aligned = hashed_splits.join(
            misaligned, [*_TREE_KEYS, "path", "low"], "left_anti"
        )
        hashed_splits = materialize(
            aligned.unionByName(_hash_splits(misaligned, shape))
        )
    nodes = hashed_splits.select(*_TREE_KEYS, "path", F.inline("nodes"))
    branches = nodes.where(F.col("level") == shape.height - 1).groupBy(
        *_TREE_KEYS, "path"
    )
    return nodes.drop("path").unionByName(
        branches.applyInArrow(build_root, from_arrow_schema(_TREE_SCHEMA))
    )


def _compare_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Collect the distinct ``versions`` of each node in a level, and flag whether all replicas match and are valid."""
    version = F.struct("replica", "digest", "length", "target_uri", "sound")
    grouped = nodes.groupBy("archive", "position").agg(
        F.collect_set(version).alias("versions")
    )
    digests_match = (
        F.size(
            F.array_distinct(
                F.transform("versions.digest", lambda digest: F.hex(digest))
            )
        )
        == 1
    )
    return grouped.withColumn(
        "agreed",
        digests_match
        & (F.size("versions") == n_replicas)
        & F.array_min("versions.sound"),
    )


def _classify_replica_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify each replica's copy of the mismatched records against the most common valid version."""

    def with_priority(version: Column) -> Column:
        votes = F.size(
            F.filter("versions", lambda other: other.digest == version.digest)
        )
        tiebreaker = -F.array_position(F.lit(list(replicas)), version.replica)
        return F.struct(
            F.array(votes, tiebreaker).alias("standing"), version.alias("trusted")
        )

    best_version = F.array_max(
        F.transform(F.filter("versions", lambda version: version.sound), with_priority)
    )
    replica_digests = (
        records.select("archive", F.inline("versions"))
        .select("archive", "replica", "digest")
        .distinct()
    )
    copies = (
        with_struct_fields(records, best_version)
        .select(
            "*", "trusted.digest", F.explode(F.lit(list(replicas))).alias("replica")
        )
        .join(
            replica_digests.withColumn("held", F.lit(True)),
            replica_digests.columns,
            "left",
        )
        .withColumn(
            "own",
            F.explode_outer(
                F.filter(
                    "versions", lambda version: version.replica == F.col("replica")
                )
            ),
        )
    )
    # Lost or inserted bytes shift all later records. A record's expected offset is the one with the highest priority.
    is_expected_offset = F.col("standing") == F.max("standing").over(
        Window.partitionBy(*replica_digests.columns)
    )
    status = (
        F.when(~F.col("own.sound"), "corrupt")
        .when(F.isnull("trusted") | (F.col("own.digest") == F.col("digest")), None)
        .when(F.col("held"), F.when(is_expected_offset, "moved"))
        .when(
            F.isnotnull("own")
            & F.col("own.target_uri").eqNullSafe(F.col("trusted.target_uri")),
            "altered",
        )
        .otherwise("missing")
    )
    return copies.select(
        "archive",
        "replica",
        status.alias("status"),
        F.col("position").alias("offset"),
        F.when(~F.col("own.sound"), F.col("own.length"))
        .otherwise(F.col("trusted.length"))
        .alias("length"),
        F.coalesce("trusted.target_uri", "own.target_uri").alias("target_uri"),
        F.col("trusted.replica").alias("repair_from"),
    ).where("status IS NOT NULL")


def find_mismatched_nodes(
    trees: DataFrame, n_replicas: int, shape: TreeShape = TreeShape()
) -> list[DataFrame]:
    """Compare the trees top-down, descending only into mismatched or invalid nodes. Return one DataFrame per level."""
    levels = [_compare_nodes(trees.where(F.col("level") == shape.height), n_replicas)]
    for level in reversed(range(shape.height)):
        mismatched_parents = (
            levels[-1]
            .where("NOT agreed")
            .select("archive", F.col("position").alias("parent"))
        )
        children = trees.where(F.col("level") == level).join(
            mismatched_parents, ["archive", "parent"], "left_semi"
        )
        levels.append(_compare_nodes(children, n_replicas))
    return levels


def audit_replicas(
    trees: DataFrame, replicas: Sequence[str], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Compare ``build_merkle_trees`` output across ``replicas``. Return ``archive``, ``replica``, ``status``,
    ``offset``, ``length``, ``target_uri`` and ``repair_from`` (a replica that has the record).

    An archive whose roots all agree produces one ``intact`` row per replica. Otherwise each faulty record produces
    one row: ``corrupt`` if it is unreadable or fails its digest check, even in every replica; ``altered`` if it is
    valid but outvoted; ``moved`` if the replica has it at another offset; ``missing`` if the replica lacks the record
    or the whole archive. Ties go to the replica listed first.

    Duplicate rows count once, and different contents under the same name are each audited. Unlisted replicas and
    other columns are ignored, and empty input returns no rows.
    """
    if not replicas or len(set(replicas)) < len(replicas):
        raise ValueError("name each replica once")
    trees = materialize(
        trees.select(*_TREE_SCHEMA.names).where(F.col("replica").isin(*replicas))
    )
    roots, *_, records = find_mismatched_nodes(trees, len(replicas), shape)
    intact = (
        roots.where("agreed")
        .select("archive", F.col("position").alias("offset"), F.inline("versions"))
        .select(
            "archive", "replica", F.lit("intact").alias("status"), "offset", "length"
        )
    )
    return intact.unionByName(
        _classify_replica_records(materialize(records.where("NOT agreed")), replicas),
        allowMissingColumns=True,
    )
