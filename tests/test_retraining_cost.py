"""Compare the full-scan steps of periodic retraining with their naive equivalents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.models.horizon_regression import compute_gram_matrices
from demandlake.models.origins import WindowLayout
from demandlake.plans.ingest import CorrectedTransactions
from demandlake.sources.tables import read_table, read_transactions
from tests.support import assert_same_rows, traffic


def test_initial_load_writes_table_once(spark, tiny_dir, tmp_path):
    lines_df = read_transactions(spark, tiny_dir)
    exports_df = read_table(spark, tiny_dir, "transaction_exports")
    two_step, single_step = (
        CorrectedTransactions(spark, str(tmp_path / name))
        for name in ("in_turn", "at_once")
    )
    with traffic(spark) as two_step_metrics:
        two_step.start_from(lines_df)
        expected = two_step.merge(exports_df, "first")
    with traffic(spark) as single_step_metrics:
        actual = single_step.start_and_merge(lines_df, exports_df, "first")
    assert (
        single_step_metrics["rows_written"]
        < two_step_metrics["rows_written"] - 0.8 * lines_df.count()
    )
    for result in (actual, single_step.start_and_merge(lines_df, exports_df, "first")):
        assert_same_rows(result.table.toArrow(), expected.table.toArrow())
        assert (
            result.counts == expected.counts
            and result.quarantine.count() == expected.quarantine.count()
        )
    assert (
        len(list((tmp_path / "at_once" / "transactions" / "_versions").glob("0*"))) == 1
    )


def test_batched_gram_matrices_match_lag_based_reference(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    daily_df = session.range(90).selectExpr(
        "'Lobby' AS device_name",
        "string(id % 3) AS barcode",
        "date_add(DATE '2022-01-03', int(id div 3)) AS sale_day",
        "id div 3 % 7 AS week_day",
        "double(pmod(hash(id), 9)) AS units",
        "1 + id % 4 / 2 AS usual",
        "id % 3 % 2 AS quiet_weekends",
        "if(id > 5 AND id % 11 > 0, 1 + id % 5 / 4, null) AS weight",
        "id % 13 / 5 AS label",
        "id > 70 AS is_validation",
    )
    layout = WindowLayout(["week_day"], window_days=4, days_ahead=3)
    examples = layout.with_past(daily_df, F.col("weight").isNotNull()).collect()
    for is_validation, gram_matrix in enumerate(
        compute_gram_matrices(layout.in_order(daily_df), layout)
    ):
        split_rows = [row for row in examples if row.is_validation == is_validation]
        values = np.array([[*row.past, *row.own, 1, row.label] for row in split_rows])
        assert gram_matrix == pytest.approx(
            values.T * [row.weight for row in split_rows] @ values
        )
