"""Command-line interface: one subcommand per job, with an option for each of the job's settings."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import MISSING, dataclass, fields
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from demandlake.plans import (
    clustering,
    customers,
    experiments,
    horizons,
    hours,
    pricing,
    recommend,
    retraining,
    sales_store,
    stocking,
)
from demandlake.plans.forecast import ForecastJob, ForecastSettings
from demandlake.plans.ingest import CorrectedTransactions, ingest_exports
from demandlake.queries import catalog
from demandlake.schemas import TRANSACTION_SCHEMA, to_ddl
from demandlake.session import build_session
from demandlake.sources.exports import read_export_files
from demandlake.sources.sales_sheet import header_map, read_sales_sheet, read_sheet
from demandlake.sources.stored_table import read_stored_table
from demandlake.sources.tables import (
    TableSource,
    read_table,
    read_transactions,
    with_tables,
)
from demandlake.streaming.bundles import BundleCounts
from demandlake.streaming.demand import DailyDemand, HourlyDemand
from demandlake.streaming.lines import PreparedLines
from demandlake.streaming.monitor import ForecastMonitor
from demandlake.streaming.prices import PriceShares

# Streaming table name -> (table class, static input tables, option that controls its partitioning).
LIVE_TABLES = {
    "lines": (PreparedLines, ["device_name_rules"], "period"),
    "hourly": (HourlyDemand, [], "period"),
    "daily": (DailyDemand, [], "period"),
    "bundles": (BundleCounts, [], "n_parts"),
    "prices": (PriceShares, [], "n_parts"),
    "monitor": (ForecastMonitor, ["forecast_log"], "period"),
}


@dataclass(frozen=True)
class ForecastOptions(ForecastSettings):
    mode: str = "train"


@dataclass(frozen=True)
class DeliveryOptions:
    delivery: str
    period: str = "month"


@dataclass(frozen=True)
class FollowOptions:
    table: str
    landing: str
    files_per_batch: int = 1000
    every: str | None = None
    period: str = "month"
    n_parts: int = 8

    def __post_init__(self):
        if self.table not in LIVE_TABLES:
            raise ValueError(
                f"unknown live table {self.table!r}; choose from {', '.join(LIVE_TABLES)}"
            )


@dataclass(frozen=True)
class QueryOptions:
    name: str

    def __post_init__(self):
        if self.name not in catalog():
            choices = "".join(
                f"\n  {name}: {query.__doc__}" for name, query in catalog().items()
            )
            raise ValueError(f"unknown query {self.name!r}; choose from{choices}")


@dataclass(frozen=True)
class RetrainingOptions(ForecastSettings, DeliveryOptions):
    pass


@dataclass(frozen=True)
class SheetOptions:
    """CSV read options. ``headers`` maps CSV headers to column names, e.g. ``Sold on=sold_at``."""

    headers: Sequence[str] = ()
    multi_line: bool = False


@dataclass(frozen=True)
class StoreOptions:
    headers: Sequence[str] = ()
    n_buckets: int | None = None


@dataclass(frozen=True)
class SourceOverrides:
    """Overrides for a data directory's tables, read from another command's output or from CSV files."""

    sales_store: str | None = None
    stored_transactions: str | None = None
    stored_prepared_lines: str | None = None
    weather_sheet: str | None = None
    holiday_sheet: str | None = None
    headers: Sequence[str] = ()

    def beside(self, spark: SparkSession, data_dir: str) -> TableSource:
        table_paths = {
            "cabinet_transactions": self.stored_transactions,
            "prepared_lines": self.stored_prepared_lines,
        }
        csv_paths = {
            "weather_readings": self.weather_sheet,
            "holiday_calendar": self.holiday_sheet,
        }
        sales_override = (
            {"cabinet_transactions": sales_store.read_sales(spark, self.sales_store)}
            if self.sales_store
            else {}
        )
        return with_tables(
            with_tables(data_dir, **sales_override),
            **{
                name: read_stored_table(spark, path, to_ddl(TRANSACTION_SCHEMA))
                for name, path in table_paths.items()
                if path
            },
            **{
                name: read_sheet(spark, path, name, header_map(self.headers))
                for name, path in csv_paths.items()
                if path
            },
        )


def _forecast(
    spark: SparkSession, data: TableSource, output_dir: str, options: ForecastOptions
) -> None:
    """Backtest the demand models (--mode train), or forecast with the best model per series (--mode infer)."""
    ForecastJob(spark, data, output_dir, options).run(options.mode)


def _retrain(
    spark: SparkSession, data: TableSource, output_dir: str, options: RetrainingOptions
) -> None:
    """Merge a delivery into the stored transactions, retrain the demand models on them, and forecast."""
    retraining.run(spark, data, output_dir, options.delivery, options, options.period)


def _import_sheet(
    spark: SparkSession, sheet: str, data_dir: str, options: SheetOptions
) -> None:
    """Initialize a data directory from a sales CSV file."""
    transactions_df = read_sales_sheet(
        spark, sheet, header_map(options.headers), options.multi_line
    )
    transactions_df.write.parquet(f"{data_dir}/cabinet_transactions.parquet")


def _store(
    spark: SparkSession, sheet: str, output_dir: str, options: StoreOptions
) -> None:
    """Load a large sales CSV file into a table partitioned by month and bucketed by series; report monthly sales."""
    sales_store.load_sales_file(
        spark, sheet, output_dir, header_map(options.headers), options.n_buckets
    )


def _plan(
    spark: SparkSession, sheet: str, output_dir: str, options: SheetOptions
) -> None:
    """Plan each cabinet's stock for next week, with products to add and remove, from a sales CSV file alone."""
    stocking.plan_from_sheet(
        spark, sheet, output_dir, header_map(options.headers), options.multi_line
    )


def _ingest(
    spark: SparkSession, delivered: str, output_dir: str, options: DeliveryOptions
) -> None:
    """Ingest a directory of delivered CSV exports, quarantining malformed records."""
    ingest_exports(
        read_export_files(spark, delivered),
        output_dir,
        options.delivery,
        options.period,
    )


def _merge(
    spark: SparkSession, data_dir: str, output_dir: str, options: DeliveryOptions
) -> None:
    """Merge the delivered backlog and corrections into a stored copy of the transactions."""
    table = CorrectedTransactions(spark, output_dir, options.period)
    table.start_from(read_transactions(spark, data_dir))
    table.merge(read_table(spark, data_dir, "transaction_exports"), options.delivery)


def _follow(
    spark: SparkSession, data_dir: str, output_dir: str, options: FollowOptions
) -> None:
    """Incrementally update a streaming table from Parquet files arriving in a landing directory."""
    table_cls, static_tables, partition_option = LIVE_TABLES[options.table]
    static_dfs = [read_table(spark, data_dir, name) for name in static_tables]
    table = table_cls(
        spark,
        output_dir,
        *static_dfs,
        **{partition_option: getattr(options, partition_option)},
    )
    table.follow(
        options.landing, options.files_per_batch, options.every
    ).awaitTermination()


def _query(
    spark: SparkSession, data: TableSource, output_dir: str, options: QueryOptions
) -> None:
    """Write a predefined query's result to a new Parquet directory; an unknown --name lists all queries."""
    catalog()[options.name](spark, data).write.parquet(output_dir)


class Command(NamedTuple):
    run: Callable[[SparkSession, TableSource, str, object], object]
    settings: type
    takes_sources: bool = True


COMMANDS = {
    "import-sheet": Command(_import_sheet, SheetOptions, takes_sources=False),
    "store": Command(_store, StoreOptions, takes_sources=False),
    "plan": Command(_plan, SheetOptions, takes_sources=False),
    "ingest": Command(_ingest, DeliveryOptions, takes_sources=False),
    "merge": Command(_merge, DeliveryOptions, takes_sources=False),
    "retrain": Command(_retrain, RetrainingOptions),
    "forecast": Command(_forecast, ForecastOptions),
    "horizons": Command(horizons.backtest_horizons, horizons.HorizonSettings),
    "intervals": Command(horizons.forecast_intervals, horizons.IntervalSettings),
    "experiment": Command(experiments.run, ForecastSettings),
    "hours": Command(hours.run, hours.HourSettings),
    "cluster": Command(clustering.run, clustering.ClusterSettings),
    "recommend": Command(recommend.run, recommend.RecommendSettings),
    "recommend-by-cluster": Command(
        recommend.run_by_cluster, recommend.ClusteredSettings
    ),
    "recommend-to-customers": Command(customers.run, customers.CustomerSettings),
    "price": Command(pricing.run, pricing.PricingSettings),
    "elasticity": Command(pricing.estimate_elasticities, pricing.ElasticitySettings),
    "follow": Command(_follow, FollowOptions, takes_sources=False),
    "query": Command(_query, QueryOptions),
}

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        summary = command.run.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "input", help="the data folder, or the CSV files to load"
        )
        subparser.add_argument("output", help="the folder for the results")
        for field in fields(command.settings) + (
            fields(SourceOverrides) if command.takes_sources else ()
        ):
            kwargs = {"required": True}
            if field.default is not MISSING:
                kwargs = {"default": field.default, "help": "default: %(default)s"}
            subparser.add_argument(
                f"--{field.name.replace('_', '-')}",
                **kwargs,
                **_ARGPARSE_KWARGS_BY_TYPE.get(field.type, {}),
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = COMMANDS[args.pop("command")]
    input_path = args.pop("input")
    output_dir = args.pop("output")
    overrides = command.takes_sources and SourceOverrides(
        **{field.name: args.pop(field.name) for field in fields(SourceOverrides)}
    )
    try:
        settings = command.settings(**args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("demandlake").setLevel(logging.INFO)
    spark = spark or build_session()
    command.run(
        spark,
        overrides.beside(spark, input_path) if overrides else input_path,
        output_dir,
        settings,
    )
