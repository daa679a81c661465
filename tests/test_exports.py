import csv
import io
import random

import pytest

from demandlake.plans.ingest import CorrectedTransactions, ingest_exports
from demandlake.queries.ingest import rejected_export_lines
from demandlake.queries.ingest_sql import INGEST_TRANSACTION_EXPORTS
from demandlake.schemas import TRANSACTION_SCHEMA
from demandlake.sources import stored_table
from demandlake.sources.exports import parse_exports, read_export_files
from tests.support import (
    at,
    connect_duckdb,
    make_order_lines,
    collect_sorted_rows,
    table,
    traffic,
    transactions,
)
from tests.test_bulk_loads import make_bulk_lines

HEADER = ",".join(TRANSACTION_SCHEMA)


def make_csv_text(quoting=csv.QUOTE_MINIMAL, **overrides) -> str:
    line = {**make_order_lines([{}])[0], **overrides}
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [line[name] for name in TRANSACTION_SCHEMA]
    )
    return buffer.getvalue().removesuffix("\r\n")


def exports(spark, lines: dict[int, str]):
    rows = [
        {"record_id": n, "file_name": "a.csv", "line_no": n, "raw_line": line}
        for n, line in lines.items()
    ]
    return table(spark, "transaction_exports", rows)


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a ,\"\\\t#é'\n𝐚", k=rng.randrange(7))) for _ in range(600)
    ] + ['"x,' * 20000]
    quote_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    lines = {
        n: make_csv_text(quote_modes[n % 2], product_name=text, order_status=text)
        for n, text in enumerate(texts)
    }
    parsed = collect_sorted_rows(
        parse_exports(exports(spark, lines)),
        "record_id",
        "verdict",
        "product_name",
        "order_status",
    )
    assert parsed == [
        (n, "accepted", text or None, text or None) for n, text in enumerate(texts)
    ]


def test_malformed_lines_report_rejection_reason(spark):
    # Synthetic malformed lines, mapped to their expected rejection reasons.
    expected_reasons = {
        make_csv_text()[:-30]: "wrong number of fields",
        make_csv_text() + ",": "wrong number of fields",
        " ": "wrong number of fields",
        make_csv_text().replace("DONE", '"DONE'): "broken quotes",
        make_csv_text().replace("cola", '"co"la'): "broken quotes",
        make_csv_text(price="2,5"): "price is not a valid double",
        make_csv_text(price="1e3"): "price is not a valid double",
        make_csv_text(price="NaN"): "price is not a valid double",
        make_csv_text(price="9" * 400): "price is not a valid double",
        make_csv_text(total_count="two"): "total_count is not a valid int",
        make_csv_text(total_count=" 2"): "total_count is not a valid int",
        make_csv_text(total_count=2**31): "total_count is not a valid int",
        make_csv_text(is_discounted="true"): "is_discounted is not a valid boolean",
        make_csv_text(sale_date="2022-02-30"): "sale_date is not a valid date",
        make_csv_text(
            sold_at="2022-03-06T12:00:00"
        ): "sold_at is not a valid timestamp_ntz",
        make_csv_text(line_id=None): "line_id is missing",
        make_csv_text(received_at=None): "received_at is missing",
    }
    parsed_df = parse_exports(exports(spark, dict(enumerate(expected_reasons))))
    assert collect_sorted_rows(parsed_df, "raw_line", "reason") == sorted(
        expected_reasons.items()
    )


def test_ingest_is_idempotent_and_accounts_for_all_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "monday.csv").write_text(
        "\r\n".join([HEADER, make_csv_text(), make_csv_text(), "", HEADER, "cut,short"])
    )
    for _ in range(2):
        result = ingest_exports(
            read_export_files(spark, str(tmp_path / "in")),
            str(tmp_path / "out"),
            "monday",
        )
    assert result.counts == {"accepted": 2, "rejected": 1, "skipped": 3}
    assert [row.asDict() for row in result.table.collect()] == make_order_lines(
        [{}]
    ) * 2
    assert collect_sorted_rows(result.quarantine) == [
        ("monday", "monday.csv", "cut,short", "wrong number of fields")
    ]


def test_rejected_count_excludes_accepted_and_skipped_lines(spark, small_dir):
    data_lines_sql = "SELECT * FROM transaction_exports WHERE raw_line <> '' AND raw_line NOT LIKE 'line_id,%'"
    n_data_lines, n_accepted = (
        len(connect_duckdb(small_dir).sql(q).fetchall())
        for q in (data_lines_sql, INGEST_TRANSACTION_EXPORTS)
    )
    assert (
        rejected_export_lines(spark, small_dir).dropna().count()
        == n_data_lines - n_accepted
        > 0
    )


@pytest.fixture(scope="module")
def deliveries(spark):
    later = at("2022-04-01 00:00:00")
    earlier = at("2022-01-01 00:00:00")
    first_batch = {
        1: make_csv_text(
            line_id=1, received_at=later, sale_date="2021-12-31", price=None
        ),
        2: make_csv_text(line_id=2, price=3.0),
        3: make_csv_text(line_id=3, received_at=earlier, price=4.0),
        4: make_csv_text(line_id=9, price=5.0),
    }
    second_batch = {
        5: make_csv_text(line_id=2, price=6.0),
        6: make_csv_text(line_id=9, price=7.0),
        7: "cut,short",
    }
    return {
        "first": exports(spark, first_batch),
        "second": exports(spark, second_batch),
    }


EXPECTED_MERGED_ROWS = [
    (1, None, "updated"),
    (2, 6.0, "updated"),
    (3, 2.0, "kept"),
    (4, 2.0, "kept"),
    (9, 7.0, "inserted"),
]


def init_corrected_transactions(spark, table_dir) -> CorrectedTransactions:
    corrected = CorrectedTransactions(spark, str(table_dir))
    lines_df = transactions(spark, [{}, {}, {}, {"sold_at": None}])
    corrected.start_from(lines_df.union(lines_df))
    return corrected


def test_merge_keeps_latest_version_regardless_of_batch_order(
    spark, tmp_path, deliveries
):
    corrected = init_corrected_transactions(spark, tmp_path)
    for batch_name, batch_df in [
        ("b", deliveries["second"]),
        ("a", deliveries["first"]),
        ("b again", deliveries["second"]),
    ]:
        corrected.merge(batch_df, batch_name)
    assert (
        collect_sorted_rows(corrected.read(), "line_id", "price", "change_kind")
        == EXPECTED_MERGED_ROWS
    )


def test_interrupted_merge_can_be_retried(spark, tmp_path, deliveries, monkeypatch):
    init_corrected_transactions(spark, tmp_path).merge(deliveries["first"], "first")
    original_move = stored_table.files.move

    def fail_before_commit(session, source, target):
        if "/transactions/" in target:
            raise InterruptedError
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table.files, "move", fail_before_commit)
        init_corrected_transactions(spark, tmp_path).merge(
            deliveries["second"], "second"
        )
    result = init_corrected_transactions(spark, tmp_path).merge(
        deliveries["second"], "second"
    )
    assert (
        collect_sorted_rows(result.table, "line_id", "price", "change_kind")
        == EXPECTED_MERGED_ROWS
    )
    assert result.quarantine.count() == 1


def test_merge_shuffles_only_rows_that_may_change(spark, tmp_path):
    lines_df = make_bulk_lines(spark, 0, 20_000)
    corrected = CorrectedTransactions(spark, str(tmp_path))
    with traffic(spark) as io_metrics:
        corrected.start_from(lines_df)
        merged_df = corrected.merge(exports(spark, {1: make_csv_text()}), "first").table
    assert collect_sorted_rows(merged_df, "line_id", "change_kind") == [
        (n, "updated" if n == 1 else "kept") for n in range(20_000)
    ]
    assert 0 < io_metrics["shuffled"] < 40 * 20_000
