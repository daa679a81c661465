import csv
from pathlib import Path

import pytest

from demandlake.queries import ingest
from demandlake.schemas import TABLE_SCHEMAS
from demandlake.sources.holidays import report_invalid_dates
from demandlake.sources.sinks import publish_csv, read_published
from demandlake.sources.tables import read_table
from demandlake.sources.weather import report_invalid_timestamps
from tests.support import day, collect_sorted_rows


def write_csv(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    with open(data_dir / f"{table_name}.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, TABLE_SCHEMAS[table_name])
        writer.writeheader()
        writer.writerows(rows)
    return str(data_dir)


def test_weather_csv_is_aggregated_by_utc_date(spark, tmp_path):
    valid_readings = {
        "2022-01-02 00:30:00+01:00": 1.0,
        "2022-01-01T12:00:00Z": 2.0,
        "2022-01-01 23:45:00-00:30": 7.0,
    }
    # Synthetic malformed timestamps.
    invalid_timestamps = [
        "2022-02-30 10:00:00Z",
        "2022-01-01 24:00:00Z",
        "2022-01-01 10:00:00+01:75",
        "2022-01-01",
        None,
    ]
    readings = {**valid_readings, **dict.fromkeys(invalid_timestamps, 99.0)}
    rows = [
        {"observed_at": timestamp, "country": "Northland", "temperature": value}
        for timestamp, value in readings.items()
    ]
    data_dir = write_csv(tmp_path, "weather_readings", rows)
    assert collect_sorted_rows(ingest.load_weather_daily(spark, data_dir)) == [
        (day("2022-01-01"), "Northland", 1.5, None),
        (day("2022-01-02"), "Northland", 7.0, None),
    ]
    assert report_invalid_timestamps(
        read_table(spark, data_dir, "weather_readings")
    ) == len(invalid_timestamps)


def test_holiday_csv_supports_three_date_formats(spark, tmp_path):
    valid_dates = ["2021-05-01", "2022-05-01 00:00:00", "12/25/2021", "02/29/2020"]
    # Synthetic malformed dates.
    invalid_dates = [
        "02/29/2021",
        "25/12/2021",
        "2021-5-1",
        "2021-05-02 25:00:00",
        "tbd",
        None,
    ]
    rows = [
        {"country": "Northland", "holiday_date": text}
        for text in valid_dates + invalid_dates
    ]
    data_dir = write_csv(tmp_path, "holiday_calendar", rows)
    assert collect_sorted_rows(
        ingest.load_holiday_days(spark, data_dir), "month_day"
    ) == [("02-29",), ("05-01",), ("12-25",)]
    assert report_invalid_dates(read_table(spark, data_dir, "holiday_calendar")) == len(
        invalid_dates
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        'a "quote", a comma',
        "",
        None,
        "two\nlines",
        "back\\slash",
        "007",
        "#1",
        "Укроп",
    ]
    df = spark.createDataFrame(
        [(text, None, n) for n, text in enumerate(texts)],
        "text string, x double, n int",
    )
    publish_csv(df, str(tmp_path), "texts")
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path), "texts", "text string, x double, n int")
    ) == collect_sorted_rows(df)


def test_publish_csv_overwrites_output_only_on_success(spark, tmp_path):
    publish_csv(spark.range(5), str(tmp_path), "ids")
    publish_csv(spark.range(2), str(tmp_path), "ids")
    with pytest.raises(Exception, match="broken"):
        publish_csv(
            spark.range(9).selectExpr("int(raise_error('broken')) AS id"),
            str(tmp_path),
            "ids",
        )
    assert collect_sorted_rows(
        spark.read.csv(str(tmp_path / "ids"), header=True), "id"
    ) == [("0",), ("1",)]
