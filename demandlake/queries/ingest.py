"""Loading, cleaning and auditing the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import files
from demandlake.operators.guards import find_duplicates
from demandlake.operators.joins import join_lookup
from demandlake.operators.name_history import build_history_with_line_counts
from demandlake.operators.prepare import audit_name_rules
from demandlake.plans.ingest import CorrectedTransactions, ingest_exports
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.scratch import materialize, output_path, scratch_path
from demandlake.sources.exports import REJECTED, parse_exports
from demandlake.sources.holidays import holiday_days, report_invalid_dates
from demandlake.sources.tables import read_table, read_transactions
from demandlake.sources.weather import daily_weather, report_invalid_timestamps


def ingest_transaction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived export lines to CSV files, ingest them, and return the accepted rows."""
    archive = read_table(spark, data_dir, "transaction_exports").select(
        "file_name", "raw_line"
    )
    # Records with embedded newlines would be split when read back from a text file, so ingest them directly.
    has_newline = F.col("raw_line").rlike(r"[\r\n]")
    landing_path = scratch_path(spark, "delivered")
    archive.where(~has_newline).write.partitionBy("file_name").text(landing_path)
    file_lines = spark.read.schema("value string, file_name string").text(landing_path)
    raw_lines = archive.where(has_newline)
    if len(files.input_files(file_lines)):
        raw_lines = raw_lines.union(file_lines.select("file_name", "value"))
    return ingest_exports(raw_lines, output_path(spark, "ingested"), "archive").table


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected export lines with their source location and rejection reason, to report to the supplier."""
    parsed = parse_exports(read_table(spark, data_dir, "transaction_exports"))
    # Materialize before filtering: predicate pushdown into the parser would split each line once per check.
    validation_results = materialize(
        parsed.select(
            "record_id", "file_name", "line_no", "raw_line", "reason", "verdict"
        )
    )
    return validation_results.where(F.col("verdict") == REJECTED).drop("verdict")


def merge_export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions after upserting the delivered backlog and corrections."""
    corrected = CorrectedTransactions(spark, output_path(spark, "corrected"))
    corrected.start_from(read_transactions(spark, data_dir))
    return corrected.merge(
        read_table(spark, data_dir, "transaction_exports"), "archive"
    ).table


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions on or after the start date, with corrected, country-qualified cabinet names."""
    return load_prepared_transactions(spark, data_dir)


def device_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions where each name rule matches, takes precedence and changes the name."""
    return audit_name_rules(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "device_name_rules"),
    )


def device_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's name history as non-overlapping validity periods with transaction counts."""
    return build_history_with_line_counts(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "device_name_rules"),
    )


def duplicate_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction rows. Full rows are compared only for duplicated line IDs."""
    transactions = read_transactions(spark, data_dir)
    duplicate_ids = materialize(
        find_duplicates(transactions, ["line_id"]).select("line_id")
    )
    candidates = join_lookup(transactions, duplicate_ids, ["line_id"], "semi")
    return find_duplicates(candidates).select(
        "line_id", "device_name", "barcode", "sold_at", "copies"
    )


def load_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and humidity per country and UTC day, logging the number of invalid timestamps."""
    readings = read_table(spark, data_dir, "weather_readings")
    report_invalid_timestamps(readings)
    return daily_weather(readings)


def load_holiday_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's holidays as month-day values, logging the number of invalid dates."""
    holidays = read_table(spark, data_dir, "holiday_calendar")
    report_invalid_dates(holidays)
    return holiday_days(holidays)
