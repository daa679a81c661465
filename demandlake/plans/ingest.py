"""Ingest delivered CSV exports into stored tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators.joins import join_lookup
from demandlake.operators.screening import repeated_keys, screen
from demandlake.schemas import TRANSACTION_SCHEMA, to_ddl
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel
from demandlake.sources.exports import ACCEPTED, REJECTED, SKIPPED, parse_exports
from demandlake.sources.stored_table import (
    Load,
    StoredTable,
    partition_by_period,
    single_partition,
)

log = logging.getLogger(__name__)

_INITIAL_LOAD = Load("starting rows")


@dataclass(frozen=True)
class IngestResult:
    """The table contents after ingesting a delivery, and the delivery's line count per validation verdict."""

    table: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def _quarantine(spark: SparkSession, output_dir: str) -> StoredTable:
    schema = "delivery string, file_name string, raw_line string, reason string"
    return StoredTable(spark, f"{output_dir}/quarantine", schema, single_partition())


def _validate_and_quarantine(
    lines: DataFrame, quarantine: StoredTable, delivery: str
) -> tuple[DataFrame, dict[str, int]]:
    """Parse the lines once, quarantine rejected rows, and return the accepted rows and the count per verdict."""
    parsed = materialize(parse_exports(lines))
    rejected = parsed.where(F.col("verdict") == REJECTED)
    quarantine_rows = rejected.select(
        F.lit(delivery).alias("delivery"), "file_name", "raw_line", "reason"
    )
    count_rows, _ = run_in_parallel(
        lines.sparkSession,
        [
            parsed.groupBy("verdict").count().collect,
            lambda: quarantine.append(Load(delivery), quarantine_rows),
        ],
    )
    counts = {ACCEPTED: 0, REJECTED: 0, SKIPPED: 0, **dict(count_rows)}
    log.info("delivery %s: %s", delivery, counts)
    return parsed.where(F.col("verdict") == ACCEPTED), counts


def ingest_exports(
    lines: DataFrame, output_dir: str, delivery: str, period: str = "month"
) -> IngestResult:
    """Append a delivery's valid lines to ``<output_dir>/accepted`` and its rejected lines to ``quarantine``.

    ``lines`` has the columns ``file_name`` and ``raw_line``. Lines are not deduplicated, but ingestion is
    idempotent per delivery name.
    """
    spark = lines.sparkSession
    table = StoredTable(
        spark,
        f"{output_dir}/accepted",
        to_ddl(TRANSACTION_SCHEMA),
        partition_by_period(F.col("sale_date"), period),
    )
    quarantine = _quarantine(spark, output_dir)
    accepted, counts = _validate_and_quarantine(lines, quarantine, delivery)
    table.append(Load(delivery), accepted.select(*TRANSACTION_SCHEMA))
    return IngestResult(table.read(), quarantine.read(), counts)


def _to_initial_rows(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {"record_id": F.lit(None).cast("bigint"), "change_kind": F.lit("kept")}
    )


class CorrectedTransactions:
    """A table of the most recently received version of each ``line_id``; exports take precedence on ties.

    Each row stores the ``record_id`` from its source export, so merges are idempotent and independent of
    delivery order.
    """

    def __init__(self, spark: SparkSession, output_dir: str, period: str = "month"):
        schema = f"{to_ddl(TRANSACTION_SCHEMA)}, record_id bigint, change_kind string"
        partitioning = partition_by_period(F.col("sale_date"), period)
        self._table = StoredTable(
            spark, f"{output_dir}/transactions", schema, partitioning
        )
        self._quarantine = _quarantine(spark, output_dir)

    def start_from(self, transactions: DataFrame) -> None:
        """Run the initial load of deduplicated transactions, before the first merge. Subsequent calls are no-ops."""
        if self._table.has(_INITIAL_LOAD):
            return
        possible_duplicates, unique_rows = screen(
            transactions, repeated_keys(transactions, "line_id"), "line_id"
        )
        self._table.append(
            _INITIAL_LOAD,
            _to_initial_rows(possible_duplicates.distinct()),
            bulk=_to_initial_rows(unique_rows),
        )

    def start_and_merge(
        self, transactions: DataFrame, lines: DataFrame, delivery: str
    ) -> IngestResult:
        """Run the equivalent of ``start_from`` followed by ``merge``, using a single write if the table is new."""
        if not self._table.is_new():
            self.start_from(transactions)
            return self.merge(lines, delivery)
        accepted, counts = _validate_and_quarantine(lines, self._quarantine, delivery)
        initial_rows = _to_initial_rows(transactions.select(*TRANSACTION_SCHEMA))
        upserts = materialize(self._winners(accepted, initial_rows, has_copies=True))
        affected_keys = repeated_keys(initial_rows, "line_id").union(
            upserts.select("line_id")
        )
        possible_matches, unaffected = screen(initial_rows, affected_keys, "line_id")
        unmatched = join_lookup(
            possible_matches, upserts.select("line_id"), ["line_id"], "anti"
        ).distinct()
        self._table.create(
            [_INITIAL_LOAD, Load(delivery)],
            unmatched.unionByName(upserts.select(*unmatched.columns)),
            unaffected,
        )
        return IngestResult(self.read(), self._quarantine.read(), counts)

    def merge(self, lines: DataFrame, delivery: str) -> IngestResult:
        """Upsert a delivery's valid lines, which include a ``record_id``, and quarantine its rejected lines.

        Only the table's key columns are scanned to determine the upserts, and only partitions that gain or
        lose a row are rewritten. Within those, only rows that an upsert may replace are shuffled.
        """
        accepted, counts = _validate_and_quarantine(lines, self._quarantine, delivery)
        if not self._table.has(Load(delivery)):
            upserts = materialize(self._winners(accepted, self._table.read()))
            previous_dates = upserts.where("is_stored").selectExpr(
                "stored_date AS sale_date"
            )
            partitions = self._table.parts_of(
                upserts.select("sale_date").union(previous_dates)
            )
            possible_matches, unaffected = screen(
                self._table.read(partitions), upserts, "line_id"
            )
            unmatched = join_lookup(
                possible_matches, upserts.select("line_id"), ["line_id"], "anti"
            )
            self._table.replace(
                Load(delivery),
                partitions,
                unmatched.unionByName(upserts.select(*unmatched.columns)),
                unaffected,
            )
        return IngestResult(self.read(), self._quarantine.read(), counts)

    def read(self) -> DataFrame:
        """Return the transactions, with ``change_kind`` 'kept', 'updated' or 'inserted' relative to the initial load."""
        return self._table.read().drop("record_id")

    def _winners(
        self, accepted: DataFrame, current: DataFrame, has_copies: bool = False
    ) -> DataFrame:
        # Initial-load rows have a null record_id, which sorts first, so any export takes precedence on a tie.
        version = F.struct("received_at", "record_id")
        latest_record = F.max_by(F.struct(*TRANSACTION_SCHEMA, "record_id"), version)
        incoming = materialize(
            accepted.groupBy("line_id")
            .agg(latest_record.alias("line"))
            .select("line.*")
        )
        possible_matches = screen(current, incoming, "line_id").suspect
        matched = join_lookup(
            possible_matches, incoming.select("line_id"), ["line_id"], "semi"
        )
        stored = (matched.distinct() if has_copies else matched).select(
            "line_id",
            version.alias("stored_version"),
            F.col("sale_date").alias("stored_date"),
            F.col("change_kind").alias("stored_kind"),
        )
        return (
            incoming.join(stored, "line_id", "left")
            .withColumn("is_stored", F.col("stored_kind").isNotNull())
            .where(~F.col("is_stored") | (version > F.col("stored_version")))
            .withColumn(
                "change_kind",
                F.expr("if(stored_kind IN ('kept', 'updated'), 'updated', 'inserted')"),
            )
        )
