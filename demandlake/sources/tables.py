"""Read input tables from preloaded DataFrames, or from a folder as Parquet or CSV with a header."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import files
from demandlake.schemas import TABLE_SCHEMAS, to_ddl

# CSV dialect for all reads and writes: doubled quotes, preserved whitespace, timestamps without a time zone.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class Tables:
    """Preloaded DataFrames by table name, with an optional ``folder`` as the fallback for other tables."""

    loaded: Mapping[str, DataFrame]
    folder: str | None = None


# Input type accepted by all jobs and built-in queries.
TableSource = str | Tables


def with_tables(data: TableSource | None = None, **overrides: DataFrame) -> Tables:
    """Return the tables in ``data``, with the given DataFrames overriding any of the same name."""
    return (
        Tables({**data.loaded, **overrides}, data.folder)
        if isinstance(data, Tables)
        else Tables(overrides, data)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder, failing the job if the header or values do not match ``schema``."""
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def read_optional_table(
    spark: SparkSession, data: TableSource, name: str
) -> DataFrame | None:
    """Return the preloaded table, falling back to ``<name>.parquet``, then ``<name>.csv``, or None if not found."""
    tables = with_tables(data)
    schema = to_ddl(TABLE_SCHEMAS[name])
    if name in tables.loaded:
        return tables.loaded[name].select(
            [F.col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[name].items()]
        )
    if tables.folder is None:
        return None
    stem = f"{tables.folder}/{name}"
    if files.exists(spark, f"{stem}.parquet"):
        return spark.read.schema(schema).parquet(f"{stem}.parquet")
    return (
        read_csv(spark, f"{stem}.csv", schema)
        if files.exists(spark, f"{stem}.csv")
        else None
    )


def read_table(spark: SparkSession, data: TableSource, name: str) -> DataFrame:
    if (df := read_optional_table(spark, data, name)) is None:
        raise FileNotFoundError(
            f"no table {name} in {with_tables(data).folder or 'the loaded tables'}"
        )
    return df


def read_transactions(spark: SparkSession, data: TableSource) -> DataFrame:
    return read_table(spark, data, "cabinet_transactions")
