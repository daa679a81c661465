"""Test that bulk loads are written to a stored table without shuffling full rows."""

import pytest
from pyspark.sql import functions as F
from demandlake.scratch import materialize
from demandlake.sources.stored_table import Load
from demandlake.streaming.lines import PreparedLines
from tests.support import collect_sorted_rows, table, traffic, transactions


def make_bulk_lines(spark, start: int, end: int):
    """Build order lines with IDs in [start, end) and incompressible product names. The last ten are duplicated."""
    ids = spark.range(start, end).union(spark.range(end - 10, end)).coalesce(1)
    lines = ids.crossJoin(F.broadcast(transactions(spark, [{}])))
    overrides = {
        "line_id": F.col("id"),
        "product_name": F.sha2(F.col("id").cast("string"), 512),
    }
    return materialize(lines.withColumns(overrides).drop("id"))


def test_prepared_lines_shuffle_ids_instead_of_full_rows(spark, tmp_path):
    lines = PreparedLines(spark, str(tmp_path), table(spark, "device_name_rules", []))
    batches = [make_bulk_lines(spark, 0, 10_000), make_bulk_lines(spark, 9_900, 20_000)]
    with traffic(spark) as metrics:
        for batch_id, batch in enumerate(batches):
            lines.apply(batch, Load("stream", batch_id))
    assert collect_sorted_rows(lines.read(), "line_id") == [(n,) for n in range(20_000)]
    assert 0 < metrics["shuffled"] < 40 * 20_000
