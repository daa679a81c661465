"""Test helpers for building small inputs and comparing results with DuckDB."""

import importlib.util
import os
import random
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from demandlake.queries import catalog
from demandlake.schemas import TABLE_SCHEMAS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# Per table: the deduplication key (or None), followed by the other non-nullable columns.
NON_NULL_COLUMNS = {
    "cabinet_transactions": ("line_id", "received_at"),
    "forecast_log": ("forecast_id", "issued_at", "model_name", "target_date"),
    "hour_score_log": ("score_id", "line_id", "model_name"),
    "weather_readings": (None,),
    "holiday_calendar": (None,),
}

DEFAULT_ORDER_LINE = {
    "device_id": "unit-1",
    "device_name": "Lobby",
    "organization_id": "org-1",
    "new_location": "Northland",
    "location_name": "Main Office",
    "segment_1": "Office",
    "cabinet_ranking": 1.0,
    "barcode": "001",
    "product_name": "Cola 33 cl",
    "name_clean": "cola",
    "category": "Drinks",
    "product_type_clean": "soda",
    "name_type_text": "drink",
    "price": 2.0,
    "price_euro": 2.0,
    "total_count": 1,
    "total_sum": 2.0,
    "total_sum_euro": 2.0,
    "is_discounted": False,
    "discount_amount": 0.0,
    "paid_amount": 2.0,
    "remaining_sum": 0.0,
    "customer_id": "card-1",
    "order_status": "DONE",
}


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_order_lines(overrides: list[dict]) -> list[dict]:
    """Build one order line per dict of column overrides. By default, each line is in its own order."""
    lines = []
    for line_id, override in enumerate(overrides, 1):
        sold_at = override.get("sold_at", "2022-03-06 12:00:00")
        sold_at = at(sold_at) if isinstance(sold_at, str) else sold_at
        times = {
            "sale_date": sold_at and sold_at.date(),
            "received_at": sold_at or at("2022-01-01"),
        }
        lines.append(
            {
                **DEFAULT_ORDER_LINE,
                "line_id": line_id,
                "order_id": line_id,
                **times,
                **override,
                "sold_at": sold_at,
            }
        )
    return lines


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def transactions(spark, overrides: list[dict]):
    return table(spark, "cabinet_transactions", make_order_lines(overrides))


def write_tables(data_dir, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    os.makedirs(data_dir, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def all_queries() -> dict[str, tuple]:
    """Map each catalog query's name to its function and reference SQL (None if it has no SQL)."""
    queries = {}
    for name, query in catalog().items():
        sql_module = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(sql_module))
            if importlib.util.find_spec(sql_module)
            else {}
        )
        queries[name] = (query, statements.get(name.upper()))
    return queries


def _flatten_column(column: pa.ChunkedArray) -> list[pa.ChunkedArray]:
    if pa.types.is_list(column.type):
        return [pc.list_value_length(column), *_flatten_column(pc.list_flatten(column))]
    return [column]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to about nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for actual_col, expected_col in zip(
            _flatten_column(actual[name]), _flatten_column(expected[name]), strict=True
        ):
            assert actual_col.type == expected_col.type, name
            assert actual_col.null_count == expected_col.null_count, name
            if pa.types.is_floating(actual_col.type):
                np.testing.assert_allclose(
                    actual_col.to_numpy(),
                    expected_col.to_numpy(),
                    rtol=1e-9,
                    atol=1.1e-9,
                    err_msg=name,
                )
            else:
                assert actual_col.equals(expected_col), name


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    assert_same_rows(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def submit_selected_cases(
    request, param_name: str, run_case: Callable
) -> dict[object, Future]:
    """Submit ``run_case`` to a thread pool for every selected case of the tests that use the requesting fixture.

    Planning dominates query time on small inputs, so running a few concurrently makes the suite much faster.
    """
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    dependent_tests = [
        item for item in module_tests if request.fixturename in item.fixturenames
    ]
    return {
        case: pool.submit(run_case, case)
        for case in dict.fromkeys(
            item.callspec.params[param_name] for item in dependent_tests
        )
    }


def write_dirty_copy(source_dir: str, target_dir) -> str:
    """Copy the tables with synthetic data quality issues: random nulls, duplicate rows and heavily skewed keys."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    lines = list(
        {line["line_id"]: line for line in tables["cabinet_transactions"]}.values()
    )
    for column, hot_value in [
        ("customer_id", "staff-card"),
        ("order_id", 1),
        ("name_clean", "hot dish"),
    ]:
        for line in rng.sample(lines, len(lines) // 6):
            line[column] = hot_value
    for column, edge_value in [
        ("name_clean", "ａ wide"),
        ("name_clean", "𝐚 bold"),
        ("total_sum_euro", -40.0),
    ]:
        for line in rng.sample(lines, len(lines) // 40):
            line[column] = edge_value
    tables["cabinet_transactions"] = lines
    for name, (key, *required_columns) in NON_NULL_COLUMNS.items():
        rows = (
            list({row[key]: row for row in tables[name]}.values())
            if key
            else tables[name]
        )
        for column in [
            column
            for column in TABLE_SCHEMAS[name]
            if column != key and column not in required_columns
        ]:
            for row in rng.sample(rows, len(rows) // 40):
                row[column] = None
        tables[name] = (
            rows + rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * 200
        )
        rng.shuffle(tables[name])
    return write_tables(target_dir, **tables)


@contextmanager
def traffic(spark) -> Iterator[Counter]:
    """Yield the block's Spark I/O metrics, populated on exit: bytes ``shuffled`` and ``written``, and ``rows_written``."""
    sc = spark.sparkContext
    metrics = Counter()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        n
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
            metrics.update(rows_written=stage.outputRecords())
