"""Hour-of-sale job: predict the hour at which each selected product sells in each cabinet."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.models import hours
from demandlake.operators import series
from demandlake.operators.cabinets import (
    TOP_CABINET_SHARE,
    select_forecastable_cabinets,
    summarize_sales,
)
from demandlake.operators.history import screen_series
from demandlake.operators.hours import hit_score
from demandlake.operators.joins import join_lookup
from demandlake.operators.prepare import START_DATE
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize
from demandlake.sources.sinks import publish_csv
from demandlake.sources.tables import TableSource


@dataclass(frozen=True)
class HourSettings:
    """Settings for the hour-of-sale job.

    ``n_trees`` and ``max_depth`` configure the random forest; ``n_steps`` is the number of MLP training steps.
    """

    classifier: str = "RF"
    start_date: date = START_DATE
    organizations: Sequence[str] | None = None
    cabinet_share: float = TOP_CABINET_SHARE
    min_days: int = series.MIN_ACTIVE_DAYS
    sparsity_level: float = series.SPARSITY_LEVEL
    train_share: float = hours.TRAIN_SHARE
    top_hours: int = 5
    n_trees: int = hours.HourForest.n_trees
    max_depth: int = hours.HourForest.max_depth
    n_steps: int = hours.HourNetwork.n_steps
    seed: int = 0

    def __post_init__(self):
        if self.classifier not in hours.CLASSIFIERS:
            raise ValueError(
                f"unknown classifier {self.classifier!r}; choose from {', '.join(hours.CLASSIFIERS)}"
            )

    def model(self) -> hours.HourClassifier:
        if self.classifier == "MLP":
            return hours.HourNetwork(n_steps=self.n_steps, seed=self.seed)
        return hours.HourForest(self.n_trees, self.max_depth, seed=self.seed)


def hour_probabilities(
    spark: SparkSession, data: TableSource, settings: HourSettings = HourSettings()
) -> DataFrame:
    """Return 24 hourly rows per hold-out line of each forecastable series, with the series' accuracy and hit score."""
    transactions = load_prepared_transactions(
        spark, data, settings.start_date, settings.organizations
    )
    summary = summarize_sales(transactions, SERIES_KEYS)
    cabinets = materialize(
        select_forecastable_cabinets(summary, settings.cabinet_share, settings.min_days)
    )
    screened = screen_series(
        transactions,
        series.ScreeningCriteria(settings.min_days, level=settings.sparsity_level),
        cabinets,
    )
    selected = join_lookup(transactions, screened.passing, SERIES_KEYS, "semi")
    lines = hours.timed_lines(materialize(selected.select(*hours.LINE_COLUMNS)))
    predictions = materialize(
        hours.score_latest(lines, settings.model(), settings.train_share)
    )
    series_metrics = predictions.groupBy(*SERIES_KEYS).agg(
        hit_score(1).alias("accuracy_score"),
        hit_score(settings.top_hours).alias("hit_score"),
    )
    return join_lookup(predictions, materialize(series_metrics), SERIES_KEYS).select(
        *SERIES_KEYS,
        "product_name",
        "line_id",
        F.lit(settings.classifier).alias("model_name"),
        "accuracy_score",
        "hit_score",
        F.posexplode("hour_probs").alias("sale_hour", "sales_probability"),
    )


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: HourSettings = HourSettings(),
) -> DataFrame:
    """Predict the hours at which the selected products sell, and publish the probabilities."""
    probabilities = hour_probabilities(spark, data, settings)
    publish_csv(probabilities, output_dir, "hour_probabilities")
    return probabilities
