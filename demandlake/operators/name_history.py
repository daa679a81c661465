"""Resolve overlapping effective-dated name rules into one history per device, and range-join sales to it.

Date ranges are never exploded into days, so open-ended rules and far-future sales add no extra cost.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandlake.functions.nulls import all_not_null
from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize
from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Dates are grouped into buckets of 2**DATE_BUCKET_BITS days, assigned round-robin to N_JOIN_BUCKETS join buckets.
# A period is replicated to every join bucket it overlaps, while a sale joins only on its own. This spreads a
# high-volume device across the join buckets.
DATE_BUCKET_BITS = 5
N_JOIN_BUCKETS = 16

_SPAN_SCHEMA = pa.schema(
    {
        "device_id": pa.string(),
        "first": pa.int32(),
        "last": pa.int32(),
        "rule_no": pa.int64(),
        "name": pa.string(),
    }
)


class Span(NamedTuple):
    """An inclusive date range, ``first`` through ``last``, covered by one rule."""

    device_id: str
    first: int
    last: int
    rule_no: int
    name: str


def resolve_overlapping_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Yield maximal non-overlapping spans using a sweep line, giving precedence to the highest ``rule_no``.

    ``spans`` must belong to one device and be sorted by ``first``.
    """
    active_heap, pending, day = [], None, None
    for index, span in enumerate(chain(spans, [None])):
        next_start = span.first if span else math.inf
        while active_heap and day < next_start:
            top_span = active_heap[0][-1]
            if top_span.last < day:
                heapq.heappop(active_heap)
                continue
            extends_pending = pending and (pending.rule_no, pending.last + 1) == (
                top_span.rule_no,
                day,
            )
            if pending and not extends_pending:
                yield pending
            pending = top_span._replace(
                first=pending.first if extends_pending else day,
                last=min(top_span.last, next_start - 1),
            )
            day = pending.last + 1
        if span:
            heapq.heappush(active_heap, (-span.rule_no, index, span))
            day = span.first
    if pending:
        yield pending


def _resolve_span_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans = (
        span for batch in batches for span in map(Span, *batch.to_pydict().values())
    )
    resolved = (
        span
        for _, group in groupby(spans, attrgetter("device_id"))
        for span in resolve_overlapping_spans(group)
    )
    return (
        pa.record_batch(list(map(list, zip(*chunk))), _SPAN_SCHEMA)
        for chunk in batched(resolved, 10_000)
    )


def _resolve_spans_by_device(spans: DataFrame) -> DataFrame:
    return spans.sortWithinPartitions("device_id", "first").mapInArrow(
        _resolve_span_batches, from_arrow_schema(_SPAN_SCHEMA)
    )


def build_name_history(rules: DataFrame) -> DataFrame:
    """Return one row per device and maximal period (``valid_from`` through ``valid_until``) with one rule in effect.

    Where rules overlap, the highest ``rule_no`` takes precedence. Rules with a reversed date range or a null device,
    number or date are ignored. A rule overridden within a partition is also overridden globally, so overlaps are
    resolved map-side before the shuffle as well as after it.
    """
    spans = rules.where(
        all_not_null("device_id", "rule_no")
        & (F.col("from_date") <= F.col("until_date"))
    ).select(
        "device_id",
        F.unix_date("from_date").alias("first"),
        F.unix_date("until_date"),
        "rule_no",
        "device_name",
    )
    return _resolve_spans_by_device(
        _resolve_spans_by_device(spans).repartition("device_id")
    ).select(
        "device_id",
        F.date_from_unix_date("first").alias("valid_from"),
        F.date_from_unix_date("last").alias("valid_until"),
        "rule_no",
        F.col("name").alias("device_name"),
    )


def _date_bucket(date_col: str) -> Column:
    return F.shiftright(F.unix_date(date_col), DATE_BUCKET_BITS)


def explode_to_join_buckets(history: DataFrame) -> DataFrame:
    """Replicate each name history period to every join bucket it overlaps, at most ``N_JOIN_BUCKETS`` times."""
    first_bucket = _date_bucket("valid_from")
    date_buckets = F.sequence(
        first_bucket,
        F.least(_date_bucket("valid_until"), first_bucket + N_JOIN_BUCKETS - 1),
    )
    period = F.struct("valid_from", "valid_until", "rule_no", "device_name").alias(
        "period"
    )
    exploded = history.select(
        "device_id", period, F.explode(date_buckets).alias("_lane")
    )
    return exploded.withColumn("_lane", F.pmod("_lane", F.lit(N_JOIN_BUCKETS)))


def join_history_period(
    sales: DataFrame, history: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Add the history ``period`` that covers each row's ``device_id`` and ``sale_date``, or null if none does."""
    in_period = F.col("sale_date").between(
        F.col("period.valid_from"), F.col("period.valid_until")
    )
    bucketed_sales = sales.withColumn(
        "_lane", F.pmod(_date_bucket("sale_date"), F.lit(N_JOIN_BUCKETS))
    )
    joined = join_lookup(
        bucketed_sales,
        materialize(explode_to_join_buckets(history)),
        ["device_id", "_lane"],
        "left",
        salt_by,
        where=in_period,
    )
    return joined.drop("_lane")


def build_history_with_line_counts(
    transactions: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build the name history with ``n_lines``, the number of transaction lines in each period."""
    history = materialize(build_name_history(rules))
    daily_counts = materialize(transactions.groupBy("device_id", "sale_date").count())
    period_counts = (
        join_history_period(daily_counts, history)
        .groupBy("device_id", "period.valid_from")
        .agg(F.sum("count").alias("n_lines"))
    )
    return history.join(period_counts, ["device_id", "valid_from"], "left").fillna(
        0, ["n_lines"]
    )
