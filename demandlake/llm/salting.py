"""Salted joins of group aggregates back to their rows, for tables with skewed keys.

Each row is assigned a salt. The aggregation, which Spark partially computes before the shuffle, records the salts
present in each group, and the aggregate row is replicated for only those salts. Large groups are therefore joined
across many tasks, small groups cost nothing extra, and no list of hot keys has to be computed or broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a long, so that a group's salts fit in a bitmask.
N_SALTS = 64


def add_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a ``salt`` by hashing columns that vary within a group, so that it is deterministic across task retries."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), F.lit(N_SALTS)).cast("int")
    )


def group_totals(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate salted rows by key, recording each group's salts in the ``salts`` bitmask."""
    return df.groupBy(*keys).agg(
        *aggregations, F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    )


def explode_salts(totals: DataFrame) -> DataFrame:
    """Replicate each group's row once per ``salt`` in its bitmask."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(N_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    return totals.withColumn("salt", F.explode_outer(used_salts)).drop("salts")


def join_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join salted rows to their ``group_totals``, which may have been filtered or given more columns."""
    return df.join(explode_salts(totals), [*keys, "salt"]).drop("salt")
