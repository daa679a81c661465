"""Helpers for adding computed columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlake.llm.arrays import byte_lengths, slices_by_size

CHUNK_BYTES = 1 << 20


def utf8_bytes(column: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the text, safe for null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(utf8_bytes()).alias("text_hash"))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    texts: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to whole, non-null texts in chunks of about ``chunk_bytes`` to limit memory use."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices_by_size(byte_lengths(batch), chunk_bytes):
                yield func(batch[chunk])

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))(texts)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, dropping existing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )
