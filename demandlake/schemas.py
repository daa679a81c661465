"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from collections.abc import Mapping

SERIES_KEYS = ["device_name", "barcode"]

TRANSACTION_SCHEMA = {
    "line_id": "bigint",
    "order_id": "bigint",
    "sold_at": "timestamp_ntz",
    "sale_date": "date",
    "received_at": "timestamp_ntz",
    "device_id": "string",
    "device_name": "string",
    "organization_id": "string",
    "new_location": "string",
    "location_name": "string",
    "segment_1": "string",
    "cabinet_ranking": "double",
    "barcode": "string",
    "product_name": "string",
    "name_clean": "string",
    "category": "string",
    "product_type_clean": "string",
    "name_type_text": "string",
    "price": "double",
    "price_euro": "double",
    "total_count": "int",
    "total_sum": "double",
    "total_sum_euro": "double",
    "is_discounted": "boolean",
    "discount_amount": "double",
    "paid_amount": "double",
    "remaining_sum": "double",
    "customer_id": "string",
    "order_status": "string",
}

TABLE_SCHEMAS = {
    "cabinet_transactions": TRANSACTION_SCHEMA,
    "transaction_exports": {
        "record_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "device_name_rules": {
        "rule_no": "bigint",
        "device_id": "string",
        "from_date": "date",
        "until_date": "date",
        "device_name": "string",
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "issued_at": "timestamp_ntz",
        "model_name": "string",
        "device_name": "string",
        "barcode": "string",
        "target_date": "date",
        "predicted_units": "double",
    },
    "hour_score_log": {
        "score_id": "bigint",
        "model_name": "string",
        "line_id": "bigint",
        "device_name": "string",
        "barcode": "string",
        "sold_at": "timestamp_ntz",
        "hour_probs": "array<double>",
    },
    "weather_readings": {
        "observed_at": "string",
        "country": "string",
        "country_name": "string",
        "city": "string",
        "coordinates": "string",
        "temperature": "double",
        "humidity": "double",
    },
    "holiday_calendar": {
        "country": "string",
        "holiday_date": "string",
        "holiday_name": "string",
    },
    "stop_words": {"word": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
