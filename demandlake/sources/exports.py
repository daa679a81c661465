"""Strict line-by-line parsing of transaction CSV exports. Malformed lines are rejected without failing the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.schemas import TRANSACTION_SCHEMA, to_ddl
from demandlake.sources.tables import CSV_OPTIONS

REQUIRED_COLUMNS = ("line_id", "received_at")

# Accepted text format for each data type.
TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "double": r"-?(\d++\.?\d*+|\.\d++)",
    "boolean": r"True|False",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
ANY_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
FULL_RECORD_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(TRANSACTION_SCHEMA) - 1}}}\z"
)
HEADER_PATTERN = r'\A(line_id|"line_id")(,|\z)'

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as one ``file_name``, ``raw_line`` row per line. Large files are split across tasks."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS raw_line"
    )


def _cast_field(name: str, dtype: str) -> Column:
    """Cast a raw field to ``dtype``, returning null if it is empty or invalid."""
    field = f"fields.{name}"
    if dtype == "string":
        return F.expr(f"nullif({field}, '')")
    cast_sql = f"if({field} RLIKE r'\\A({TYPE_PATTERNS[dtype]})\\z', try_cast({field} AS {dtype}), NULL)"
    return F.expr(
        f"if(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
        if dtype == "double"
        else cast_sql
    )


def _rejection_reason() -> Column:
    """Return a line's first validation error, or null if it is valid."""
    line = F.col("raw_line")
    format_error = F.when(
        line.rlike(ANY_RECORD_PATTERN), "wrong number of fields"
    ).otherwise("broken quotes")
    reason = F.when(~line.rlike(FULL_RECORD_PATTERN), format_error)
    for name, dtype in TRANSACTION_SCHEMA.items():
        if dtype != "string":
            reason = reason.when(
                F.expr(f"fields.{name} != '' AND {name} IS NULL"),
                f"{name} is not a valid {dtype}",
            )
    for name in REQUIRED_COLUMNS:
        reason = reason.when(F.col(name).isNull(), f"{name} is missing")
    return reason


def parse_exports(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed transaction columns, adding a ``verdict`` and, if rejected, a ``reason``.

    Empty lines and headers are skipped at any position. Spark's CSV parser accepts input such as unclosed
    quotes or '1e3', so it is used only to split fields, and structure and types are validated here.
    """
    line = F.col("raw_line")
    fields = F.from_csv(
        line, to_ddl(dict.fromkeys(TRANSACTION_SCHEMA, "string")), CSV_OPTIONS
    )
    is_skipped = (line == "") | line.rlike(HEADER_PATTERN)
    verdict = (
        F.when(is_skipped, SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        lines_df.withColumn("fields", fields)
        .withColumns(
            {
                name: _cast_field(name, dtype)
                for name, dtype in TRANSACTION_SCHEMA.items()
            }
        )
        .withColumn("reason", F.when(~is_skipped, _rejection_reason()))
        .withColumn("verdict", verdict)
        .drop("fields")
    )
