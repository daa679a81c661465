"""Skew-aware joins between a large table and its lookup tables."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake import files
from demandlake.scratch import materialize

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

# A key is hot if it accounts for more than 1 / KEY_SLICES of the rows, so there are fewer than KEY_SLICES hot keys.
KEY_SLICES = 2000

# Keys are counted in a fixed number of hash buckets, regardless of cardinality. The few keys that collide with a hot
# key are salted too.
KEY_HASH_BUCKETS = 1 << 16

TILE_KEYS = ["slice_a", "slice_b"]


def _is_broadcastable(lookup: DataFrame) -> bool:
    paths, total_bytes = files.input_files(lookup), 0
    for path in paths:
        total_bytes += files.get_size_bytes(lookup.sparkSession, unquote(path))
        if total_bytes > BROADCAST_LIMIT_BYTES:
            return False
    return len(paths) > 0


def _key_slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_HASH_BUCKETS))


def _detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash bucket and its number of salt values, proportional to its share of the rows."""
    counts = materialize(rows.groupBy(_key_slot(keys).alias("_key_slot")).count())
    n_salts = F.ceil(F.col("count") * KEY_SLICES / counts.agg(F.sum("count")).scalar())
    return materialize(
        counts.select("_key_slot", n_salts.alias("_slices")).where("_slices > 1")
    )


def _join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return rows.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in key_aliases.items()
    ]
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    ).drop(*key_aliases.values())


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    salt_by: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys and replicates their lookup rows for each salt value."""
    if hot_keys.isEmpty():
        return _join(rows, lookup, keys, how, where)
    n_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key_slot", _key_slot(keys)).join(
            F.broadcast(hot_keys), "_key_slot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_slot", "_slices")

    # Align the key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema.toNullable()[key].dataType) for key in keys}
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    salt_source = F.xxhash64(salt_by) if salt_by else F.spark_partition_id()
    return _join(
        add_salt(rows, F.pmod(salt_source, n_salts)),
        replicated_lookup,
        [*keys, "_salt"],
        how,
        where,
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
    costly: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a materialized table, or a filter, projection or aggregate of one.

    The lookup is broadcast if its input files are small enough. Otherwise this uses a shuffle join and salts
    the hot keys in ``rows``, including the null key. Detecting hot keys scans ``rows`` a second time, so set
    ``costly`` to materialize it first if it is expensive to recompute.

    The default salt is the source partition ID, which spreads even identical rows but blocks predicate pushdown.
    If filters follow the join, pass a high-cardinality column as ``salt_by``.

    ``where`` is an additional join condition on top of key equality, such as a range predicate.
    """
    keys = list(keys)
    if _is_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, where)
    rows = materialize(rows) if costly else rows
    return _salted_join(
        rows, lookup, keys, how, _detect_hot_keys(rows, keys), salt_by, where
    )


def add_lookups(rows: DataFrame, lookups: Iterable[DataFrame]) -> DataFrame:
    """Left-join each lookup on the columns it shares with ``rows``, broadcasting or salting based on its size.

    Unlike chained ``join_lookup`` calls, this never executes one join to detect the hot keys of the next.
    """
    joined = rows
    for lookup in lookups:
        keys = [name for name in lookup.columns if name in rows.columns]
        if _is_broadcastable(lookup):
            joined = joined.join(F.broadcast(lookup), keys, "left")
        else:
            joined = _salted_join(
                joined, lookup, keys, "left", _detect_hot_keys(rows, keys)
            )
    return joined


def replicate_to_tiles(rows: DataFrame, side: str, salt_source: Column) -> DataFrame:
    """Replicate one join side (``a`` or ``b``) over ``slices_a`` by ``slices_b`` tiles, for keys skewed on both sides.

    Each row is assigned a slice of its own side by ``salt_source`` and replicated for every slice of the other side,
    so any two rows from opposite sides share exactly one tile, identified by ``TILE_KEYS``.
    """
    other_side = {"a": "b", "b": "a"}[side]
    own_slice = F.pmod(salt_source, f"slices_{side}")
    other_slices = F.sequence(F.lit(0), F.col(f"slices_{other_side}") - 1)
    tiled = rows.select(
        "*",
        own_slice.alias(f"slice_{side}"),
        F.explode(other_slices).alias(f"slice_{other_side}"),
    )
    return tiled.drop("slices_a", "slices_b")


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core, ahead of a fan-out or compute-heavy step.

    By default Spark sizes tasks by input bytes, which would give such a step too little parallelism.
    """
    spark = rows.sparkSession
    size_based_partitions = min(
        len(files.input_files(rows)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, size_based_partitions), *keys
    )
