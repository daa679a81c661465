"""The loading and cleaning queries in DuckDB SQL."""

from demandlake.schemas import TRANSACTION_SCHEMA

_COLUMNS = ", ".join(TRANSACTION_SCHEMA)


def prepared_transactions_sql(start_date: str) -> str:
    return f"""
SELECT t.* REPLACE (
         coalesce((SELECT arg_max(r.device_name, r.rule_no) FROM device_name_rules r
                   WHERE r.device_id = t.device_id AND t.sale_date BETWEEN r.from_date AND r.until_date),
                  t.device_name) || '-' || t.new_location AS device_name),
       strftime(sold_at, '%W') AS week_w
FROM main.cabinet_transactions t WHERE sale_date >= DATE '{start_date}'"""


def with_prepared_transactions(query: str, start_date: str = "2021-06-01") -> str:
    """Wrap ``query`` with a CTE that replaces the raw transactions with the prepared ones."""
    return f"WITH cabinet_transactions AS MATERIALIZED ({prepared_transactions_sql(start_date)}) SELECT * FROM ({query})"


PREPARE_TRANSACTIONS = prepared_transactions_sql("2021-06-01")

DEVICE_NAME_CORRECTIONS = """
WITH lines AS (SELECT row_number() OVER () AS n, device_id, sale_date, device_name FROM cabinet_transactions),
matches AS (
  SELECT r.rule_no, r.rule_no = max(r.rule_no) OVER (PARTITION BY t.n) AS won,
         t.device_name IS DISTINCT FROM r.device_name AS differs
  FROM lines t JOIN device_name_rules r
    ON r.device_id = t.device_id AND t.sale_date BETWEEN r.from_date AND r.until_date)
SELECT rule_no, device_id, count(won) AS matched_rows, count(*) FILTER (won) AS won_rows,
       count(*) FILTER (won AND differs) AS changed_rows
FROM device_name_rules LEFT JOIN matches USING (rule_no) GROUP BY ALL"""

DEVICE_NAME_HISTORY = """
WITH edges AS (
  SELECT device_id, from_date AS first_day FROM device_name_rules
  UNION SELECT device_id, until_date + 1 FROM device_name_rules),
pieces AS (
  SELECT *, lead(first_day) OVER (PARTITION BY device_id ORDER BY first_day) - 1 AS last_day,
         (SELECT max(rule_no) FROM device_name_rules r
          WHERE r.device_id = e.device_id AND first_day BETWEEN from_date AND until_date) AS rule_no
  FROM edges e),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY first_day)
            - row_number() OVER (PARTITION BY device_id, rule_no ORDER BY first_day) AS run
  FROM pieces),
periods AS (
  SELECT device_id, min(first_day) AS valid_from, max(last_day) AS valid_until, rule_no, device_name
  FROM runs JOIN device_name_rules USING (device_id, rule_no) GROUP BY device_id, rule_no, device_name, run)
SELECT *, (SELECT count(*) FROM cabinet_transactions t
           WHERE t.device_id = p.device_id AND sale_date BETWEEN valid_from AND valid_until) AS n_lines
FROM periods p"""

DUPLICATE_ROW_CHECK = f"""
SELECT line_id, device_name, barcode, sold_at, count(*) AS copies
FROM cabinet_transactions GROUP BY {_COLUMNS} HAVING count(*) > 1"""

LOAD_WEATHER_DAILY = r"""
WITH timed AS (
  SELECT *, try_strptime(observed_at[1:10] || ' ' || observed_at[12:19], '%Y-%m-%d %H:%M:%S') AS local_time,
         coalesce(try_cast(observed_at[21:22] AS INT) * 60 + try_cast(observed_at[24:25] AS INT), 0)
           * if(observed_at[20:20] = '-', -1, 1) AS minutes_east
  FROM weather_readings
  WHERE regexp_full_match(observed_at, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'))
SELECT (local_time - to_minutes(minutes_east))::DATE AS weather_date, country,
       round(avg(temperature), 6) AS temperature, round(avg(humidity), 6) AS humidity
FROM timed WHERE local_time IS NOT NULL AND country IS NOT NULL GROUP BY ALL"""

LOAD_HOLIDAY_DAYS = r"""
SELECT DISTINCT country,
       strftime(try_strptime(holiday_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']), '%m-%d') AS month_day
FROM holiday_calendar
WHERE regexp_full_match(holiday_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
  AND country IS NOT NULL AND month_day IS NOT NULL"""

_SQL_TYPES = {"timestamp_ntz": "timestamp"}
_TYPE_CHECKS = {
    "string": "true",
    "bigint": "regexp_full_match({0}, '-?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL",
    "int": "regexp_full_match({0}, '-?[0-9]+') AND try_cast({0} AS INT) IS NOT NULL",
    "double": "regexp_full_match({0}, '-?[0-9]*[.]?[0-9]*') AND isfinite(try_cast({0} AS DOUBLE))",
    "boolean": "{0} IN ('True', 'False')",
    "date": "strftime(try_cast({0} AS DATE), '%Y-%m-%d') = {0}",
    "timestamp_ntz": "strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0}",
}
_FIELDS = [
    (f"f[{i}]", name, dtype)
    for i, (name, dtype) in enumerate(TRANSACTION_SCHEMA.items(), 1)
]
_TYPED_COLUMNS = ", ".join(
    f"try_cast({field} AS {_SQL_TYPES.get(dtype, dtype)}) AS {name}"
    for field, name, dtype in _FIELDS
)
_ALL_FIELDS_VALID = " AND ".join(
    f"({field} IS NULL OR {_TYPE_CHECKS[dtype].format(field)})"
    for field, _, dtype in _FIELDS
)

_ACCEPTED_EXPORTS = f"""
WITH cut AS (
  SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts
  FROM transaction_exports),
unquoted AS (
  SELECT record_id, [nullif(if(p[1:1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] AS f
  FROM cut WHERE len(parts) = {len(TRANSACTION_SCHEMA)} AND array_to_string(parts, ',') = raw_line)
SELECT {_TYPED_COLUMNS}, record_id FROM unquoted WHERE f[1] IS NOT NULL AND f[5] IS NOT NULL AND {_ALL_FIELDS_VALID}"""

INGEST_TRANSACTION_EXPORTS = f"SELECT {_COLUMNS} FROM ({_ACCEPTED_EXPORTS})"

MERGE_EXPORT_CORRECTIONS = f"""
WITH versions AS (
  SELECT {_COLUMNS}, NULL::BIGINT AS record_id FROM cabinet_transactions
  UNION ALL SELECT * FROM ({_ACCEPTED_EXPORTS}))
SELECT {_COLUMNS},
       CASE WHEN record_id IS NULL THEN 'kept'
            WHEN bool_or(record_id IS NULL) OVER (PARTITION BY line_id) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM versions
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC, record_id DESC NULLS LAST) = 1"""
