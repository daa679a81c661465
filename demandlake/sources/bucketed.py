"""Parquet tables that are partitioned by one column, then bucketed and sorted by a key.

Filters on the partition column or the key prune files, and grouping or joining by the key needs no shuffle.
Spark stores the bucket spec in its catalog, so it is also written to a sidecar file for later sessions.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import files
from demandlake.scratch import scratch_path
from demandlake.sources.sinks import publish

LAYOUT_FILE = "_layout.json"

# One task reads a whole bucket. A bucket is skewed if it exceeds both this size and this multiple of the median.
SKEWED_BUCKET_BYTES = 1 << 30
SKEWED_BUCKET_RATIO = 3

# A task can sort an intermediate bucket of this many rows without spilling.
ROWS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class BucketLayout:
    """Partitioning and bucketing spec. Within a file, rows are sorted by ``keys`` and then by ``order``."""

    folder_column: str
    keys: Sequence[str]
    order: Sequence[str]
    n_buckets: int


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _has_skewed_bucket(spark: SparkSession, folder: str, n_buckets: int) -> bool:
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    sizes_df = files_df.groupBy(F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)).agg(
        F.sum("length").alias("n_bytes")
    )
    max_bytes, median_bytes, n_used = sizes_df.agg(
        F.max("n_bytes"), F.median("n_bytes"), F.count("*")
    ).first()
    baseline_bytes = median_bytes if 2 * n_used > n_buckets else 0
    return n_used > 0 and max_bytes > max(
        SKEWED_BUCKET_BYTES, SKEWED_BUCKET_RATIO * baseline_bytes
    )


def compute_bucket_count(spark: SparkSession, n_rows: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_BUCKET)
    )


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed so that joins, aggregations and windows on ``keys`` don't reshuffle ``df``.

    One task reads a whole bucket, so use this only when the number of rows per key is bounded.
    """
    spark = df.sparkSession
    table = f"demandlake_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    writer.saveAsTable(
        table, "parquet", path=files.qualify_path(spark, scratch_path(spark, "buckets"))
    )
    bucketed_df = spark.table(table)
    # The DataFrame's plan retains the file location and bucket spec, so the external table can be dropped.
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


def publish_bucketed(
    df: DataFrame, output_dir: str, name: str, layout: BucketLayout
) -> None:
    """Publish ``df`` in the given layout, with one file per partition and bucket, or several for large buckets."""
    spark = df.sparkSession
    table = f"demandlake_{uuid.uuid4().hex}"
    bucket = F.pmod(F.hash(*layout.keys), F.lit(layout.n_buckets))
    rebalanced_df = (
        df.withColumn("_bucket", bucket)
        .hint("rebalance", layout.folder_column, "_bucket")
        .drop("_bucket")
    )

    def write(folder: str) -> None:
        writer = rebalanced_df.write.partitionBy(layout.folder_column).bucketBy(
            layout.n_buckets, *layout.keys
        )
        writer.sortBy(*layout.keys, *layout.order).saveAsTable(
            table, "parquet", path=files.qualify_path(spark, folder)
        )
        # The table is external, so this removes the catalog entry for the staging folder but keeps the files.
        spark.sql(f"DROP TABLE {table}")
        metadata = {
            "table": table,
            "columns": df.schema.toNullable().toDDL(),
            "layout": asdict(layout),
            "has_hot_bucket": _has_skewed_bucket(spark, folder, layout.n_buckets),
        }
        files.write_text(spark, f"{folder}/{LAYOUT_FILE}", json.dumps(metadata))

    publish(spark, output_dir, name, write)


def read_bucketed(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output of ``publish_bucketed``, registering it as an external table in the session catalog.

    If a hot key skews a bucket enough to cause straggler tasks, the files are read as plain Parquet instead. The rows
    are the same, but that bucket is split across tasks and aggregations shuffle partial results as usual.
    """
    folder = files.qualify_path(spark, f"{output_dir}/{name}")
    metadata = json.loads(files.read_text(spark, f"{folder}/{LAYOUT_FILE}"))
    if metadata["has_hot_bucket"]:
        return spark.read.schema(metadata["columns"]).parquet(folder)
    layout = BucketLayout(**metadata["layout"])
    table = (
        f"demandlake_{uuid.uuid5(uuid.NAMESPACE_URL, folder + metadata['table']).hex}"
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({metadata["columns"]}) USING parquet
            PARTITIONED BY (`{layout.folder_column}`) CLUSTERED BY ({_quote_columns(layout.keys)})
            SORTED BY ({_quote_columns([*layout.keys, *layout.order])}) INTO {layout.n_buckets} BUCKETS
            LOCATION {json.dumps(folder, ensure_ascii=False)}"""
    )
    spark.catalog.recoverPartitions(table)
    return spark.table(table)
