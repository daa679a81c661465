"""Publish job results through a staging folder, so readers never see partially written output."""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandlake import files
from demandlake.session import run_in_parallel
from demandlake.sources.tables import CSV_OPTIONS


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a new staging path, then replace ``<output_dir>/<name>`` with its output.

    The swap happens only after the write completes, so a failed write leaves the last good output in place.
    The previous output is archived under ``_replaced``.
    """
    run_id = new_run_id()
    staging_path = f"{output_dir}/_staged/{name}-{run_id}"
    target_path = f"{output_dir}/{name}"
    write(staging_path)
    if files.exists(spark, target_path):
        files.move(spark, target_path, f"{output_dir}/_replaced/{name}-{run_id}")
    files.move(spark, staging_path, target_path)


def publish_csv(rows: DataFrame, output_dir: str, name: str) -> None:
    """Publish ``rows`` as CSV with a header."""
    writer = rows.hint("rebalance").write.options(**CSV_OPTIONS, header=True)
    publish(rows.sparkSession, output_dir, name, writer.csv)


def read_published(
    spark: SparkSession, output_dir: str, name: str, schema: str | StructType
) -> DataFrame:
    """Read the output of ``publish_csv``. Strings round-trip exactly, including empty and multiline values."""
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    # Spark's default nullValue would also read quoted empty strings as null.
    return reader.csv(
        f"{output_dir}/{name}",
        header=True,
        multiLine=True,
        nullValue="\0",
        mode="FAILFAST",
    )


def publish_all(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish each table as CSV under its name and read it back, so the results need no separate materialization."""
    spark = next(iter(tables.values())).sparkSession
    run_in_parallel(
        spark,
        [partial(publish_csv, df, output_dir, name) for name, df in tables.items()],
    )
    return {
        name: read_published(spark, output_dir, name, df.schema)
        for name, df in tables.items()
    }
