"""Cleaned and deduplicated order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators.prepare import START_DATE, prepare_transactions
from demandlake.operators.screening import repeated_keys, screen
from demandlake.schemas import TRANSACTION_SCHEMA, to_ddl
from demandlake.sources.stored_table import Load, StoredTable, partition_by_period
from demandlake.streaming.live_table import LiveTable


class PreparedLines(LiveTable):
    """Cleaned order lines, deduplicated within and across loads.

    A redelivered line is an exact duplicate, so only the partition for its business day needs to be checked.
    Only line IDs and candidate duplicates are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        start_date: date = START_DATE,
        period="month",
    ):
        super().__init__(spark, folder)
        self._rules, self._start_date = rules, start_date
        layout = partition_by_period(F.col("sale_date"), period)
        self._lines = StoredTable(
            spark, f"{folder}/lines", to_ddl(TRANSACTION_SCHEMA), layout
        )

    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        if self._lines.has(load_id):
            return
        existing_ids = self._lines.read(self._lines.parts_of(transactions)).select(
            "line_id"
        )
        duplicate_ids = repeated_keys(
            transactions.select("line_id").union(existing_ids), "line_id"
        )
        candidates_df, unique_df = screen(transactions, duplicate_ids, "line_id")
        deduplicated_df = candidates_df.distinct().join(existing_ids, "line_id", "anti")
        self._lines.append(
            load_id, self._cleaned(deduplicated_df), bulk=self._cleaned(unique_df)
        )

    def _cleaned(self, lines_df: DataFrame) -> DataFrame:
        return prepare_transactions(lines_df, self._rules, self._start_date).select(
            *TRANSACTION_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._lines.read()
