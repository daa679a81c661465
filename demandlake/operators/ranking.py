"""Exact row numbers over tables or groups too large to sort in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def with_ordered_id(
    df: DataFrame, order_by: Sequence[str | Column], id_column: str
) -> DataFrame:
    """Add a unique, non-consecutive id that follows ``order_by``, and materialize the result.

    Range partition boundaries are sampled, so the ids are only stable once materialized.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(id_column, F.monotonically_increasing_id()))


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``position`` and the row count ``n_rows``, over the whole table or ``within`` groups.

    ``order_by`` must be unique within a group. A large group spans several range partitions, and
    only the per-partition row counts are gathered in one place.
    """
    partitioned = with_ordered_id(df, [*within, *order_by], "_id").withColumns(
        {
            "_range": F.shiftright("_id", _ROW_BITS),
            "_place": F.col("_id") % (1 << _ROW_BITS),
        }
    )
    with_offsets = (
        _with_group_offsets(partitioned, within)
        if within
        else _with_table_offsets(partitioned)
    )
    return with_offsets.select(
        *df.columns, (F.col("_offset") + F.col("_place")).alias("position"), "n_rows"
    )


def _with_table_offsets(partitioned: DataFrame) -> DataFrame:
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate((sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0)
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[int(_range)]")
    return partitioned.withColumns(
        {"_offset": offset, "n_rows": F.lit(sum(sizes.values())).cast("bigint")}
    )


def _with_group_offsets(partitioned: DataFrame, within: Sequence[str]) -> DataFrame:
    with_group_key = partitioned.withColumn("_group", F.struct(*within))
    group_window = Window.partitionBy("_group")
    n_preceding_rows = F.sum("size").over(group_window.orderBy("_range")) - F.col(
        "size"
    )
    offsets = (
        with_group_key.groupBy("_group", "_range")
        .agg(F.count("*").alias("size"), F.min("_place").alias("first_place"))
        .select(
            "_group",
            "_range",
            (n_preceding_rows - F.col("first_place")).alias("_offset"),
            F.sum("size").over(group_window).alias("n_rows"),
        )
    )
    return with_group_key.join(offsets, ["_group", "_range"])
