"""Series profiles for a global model: baseline demand and per-series traits, computed from training periods only."""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.exact import floor_share
from demandlake.models.training import repartition_deterministically
from demandlake.operators.features import MISSING_WEATHER_SENTINEL
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

# Strength of the prior, in units sold per weekday, that shrinks a series' weekday pattern towards its cabinet's.
CABINET_PRIOR_UNITS = 30

# A series is flagged as quiet on weekends if its mean weekend day sells less than this fraction of its daily mean.
LOW_WEEKEND_RATIO = 0.6

# Traits are computed over time buckets of this many days. Demand weights decay with a half-life of HALF_LIFE_DAYS, and
# estimates are shrunk as if another SHRINKAGE_UNITS units had sold at the baseline rate.
TIME_BUCKET_DAYS = 14
HALF_LIFE_DAYS = 45
SHRINKAGE_UNITS = 40

# The covariates that a series may respond to, each with the scale used to shrink its coefficient towards zero.
COVARIATE_SCALES = {"temperature": 15, "humidity": 25, "is_holiday": 0.7}

# For tree models, relative changes in demand are rounded to the nearest multiple of this step.
DESCRIPTOR_STEP = 0.1

_POST_TRAINING_BUCKET = -1


def _baseline_deviation_sql(covariate: str) -> str:
    """Return SQL for a covariate's deviation from its series mean. Missing weather counts as zero deviation."""
    return (
        f"nvl(nullif({covariate}, {MISSING_WEATHER_SENTINEL}) - usual_{covariate}, 0)"
    )


def _recent_change_sql(covariate: str) -> str:
    """Return SQL for a covariate's deviation from its recent mean in the series."""
    return f"nvl(nullif({covariate}, {MISSING_WEATHER_SENTINEL}) - usual_{covariate} - traits.recent_{covariate}, 0)"


def _days_per_step(periods: DataFrame) -> int:
    return 1 if "week_day" in periods.columns else 7


def _time_bucket_sql(periods: DataFrame) -> str:
    return (
        f"int((last_step - step_no) div {TIME_BUCKET_DAYS // _days_per_step(periods)})"
    )


def _baseline_units(periods: DataFrame) -> Column:
    return F.expr("usual_units[week_day]" if _days_per_step(periods) == 1 else "level")


def _compute_baseline_demand(
    train_df: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Compute baseline demand per series, net of refunds. ``level`` is 0 if refunds exceed sales."""
    aggs = [
        F.expr("round(greatest(avg(units), 0), 6) AS level"),
        F.max("step_no").alias("last_step"),
    ]
    if _days_per_step(train_df) > 1:
        return (
            train_df.groupBy(*SERIES_KEYS)
            .agg(*aggs)
            .withColumn("quiet_weekends", F.lit(0))
        )
    series_df = train_df.groupBy(*SERIES_KEYS).agg(
        *aggs,
        F.expr(
            f"array({', '.join(f'greatest(sum(if(week_day = {n}, units, 0)), 0)' for n in range(7))}) AS sold"
        ),
        F.expr(
            f"array({', '.join(f'count_if(week_day = {n})' for n in range(7))}) AS days"
        ),
        *[
            F.expr(
                f"round(avg(nullif({name}, {MISSING_WEATHER_SENTINEL})), 6) AS usual_{name}"
            )
            for name in covariates
        ],
    )

    def weekday_baseline_sql(day: int) -> str:
        over_cabinet = "OVER (PARTITION BY device_name)"
        expected_units = f"days[{day}] * level"
        cabinet_factor = f"(sum(sold[{day}]) {over_cabinet} + 1) / (sum({expected_units}) {over_cabinet} + 1)"
        factor = f"(sold[{day}] + {CABINET_PRIOR_UNITS} * {cabinet_factor}) / ({expected_units} + {CABINET_PRIOR_UNITS})"
        return f"round(level * {factor}, 6)"

    return (
        series_df.withColumn(
            "usual_units",
            F.expr(f"array({', '.join(weekday_baseline_sql(n) for n in range(7))})"),
        )
        .withColumn(
            "quiet_weekends",
            F.expr(
                f"int(usual_units[5] + usual_units[6] < 2 * {LOW_WEEKEND_RATIO} * level)"
            ),
        )
        .drop("sold", "days")
    )


def _compute_series_traits(
    train_df: DataFrame, baseline_df: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Build a map per series from time bucket (numbered backwards from the latest) to traits.

    ``momentum`` and recent covariate means use earlier buckets only. Each covariate's response is estimated from the
    day-to-day variation within all other buckets, so a trend isn't mistaken for a weather effect. Leaving out a
    bucket's own data limits target leakage, so a model can learn how reliable the traits are. The post-training
    bucket uses all training buckets.
    """
    terms = {"units": "units", "usual": "usual"}
    for name in covariates:
        diff = _baseline_deviation_sql(name)
        terms |= {
            f"{name}_units": f"{diff} * units",
            name: f"{diff} * usual",
            f"{name}_2": f"pow({diff}, 2) * usual",
        }
    buckets_df = (
        train_df.join(baseline_df, SERIES_KEYS)
        .withColumn("usual", _baseline_units(train_df))
        .groupBy(*SERIES_KEYS, F.expr(_time_bucket_sql(train_df)).alias("stretch"))
        .agg(*[F.expr(f"sum({term}) AS {name}") for name, term in terms.items()])
        .withColumn(
            "stretch",
            F.expr(
                f"explode(if(stretch = 0, array(0, {_POST_TRAINING_BUCKET}), array(stretch)))"
            ),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    bucket = F.col("stretch")
    preceding_window = series_window.orderBy(bucket.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    decay = F.lit(0.5 ** (TIME_BUCKET_DAYS / HALF_LIFE_DAYS))

    def decayed_sum(name: str) -> Column:
        return F.coalesce(
            F.sum(F.col(name) * decay**bucket).over(preceding_window)
            / decay ** (bucket + 1),
            F.lit(0),
        )

    def leave_one_out_sum(expr: str) -> Column:
        bucket_value = F.expr(
            f"if(stretch = {_POST_TRAINING_BUCKET} OR usual = 0, 0, {expr})"
        )
        return F.sum(bucket_value).over(series_window) - bucket_value

    smoothed_baseline = decayed_sum("usual") + SHRINKAGE_UNITS
    traits = {
        "momentum": F.greatest(
            (decayed_sum("units") + SHRINKAGE_UNITS) / smoothed_baseline, F.lit(0)
        )
    }
    for name in covariates:
        cov = leave_one_out_sum(f"{name}_units - {name} * units / usual")
        var = (
            leave_one_out_sum(f"{name}_2 - {name} * {name} / usual")
            + SHRINKAGE_UNITS * COVARIATE_SCALES[name] ** 2
        )
        traits |= {
            f"{name}_response": cov / var,
            f"recent_{name}": decayed_sum(name) / smoothed_baseline,
        }
    entry = F.struct(
        "stretch",
        F.struct(*[F.round(trait, 6).alias(name) for name, trait in traits.items()]),
    )
    grouped_entries = buckets_df.select(*SERIES_KEYS, entry.alias("entry")).groupBy(
        *SERIES_KEYS
    )
    return grouped_entries.agg(
        F.map_from_entries(F.collect_list("entry")).alias("traits")
    )


def build_series_profiles(train_df: DataFrame) -> DataFrame:
    """Return one row per series with its ``level``, baseline units per weekday, covariate means and ``traits``."""
    covariates = [name for name in COVARIATE_SCALES if name in train_df.columns]
    baseline_df = materialize(_compute_baseline_demand(train_df, covariates))
    return baseline_df.join(
        _compute_series_traits(train_df, baseline_df, covariates), SERIES_KEYS
    )


def join_profiles(periods: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join each period to its series profile, look up its ``traits`` and add a momentum-adjusted baseline, ``usual``."""
    bucket_sql = (
        f"if(step_no > last_step, {_POST_TRAINING_BUCKET}, {_time_bucket_sql(periods)})"
    )
    return (
        periods.join(profiles_df, SERIES_KEYS)
        .withColumn(
            "traits",
            F.expr(f"coalesce(traits[{bucket_sql}], traits[{_POST_TRAINING_BUCKET}])"),
        )
        .withColumn("usual", _baseline_units(periods) * F.col("traits.momentum"))
        .drop("usual_units")
    )


def descriptor_exprs(features: Sequence[str]) -> list[str]:
    """Return SQL for the series descriptors: the quiet-weekends flag and each covariate's estimated demand effect."""
    return [
        "quiet_weekends",
        *(
            f"traits.{name}_response * {_recent_change_sql(name)}"
            for name in COVARIATE_SCALES
            if name in features
        ),
    ]


def centred_feature_exprs(features: Sequence[str]) -> list[str]:
    """Return feature SQL with covariates centred on recent means, for models that can't split on missing weather."""
    return [
        _recent_change_sql(name) if name in COVARIATE_SCALES else name
        for name in features
    ]


def to_double_array(exprs: Sequence[str]) -> Column:
    return F.expr(f"cast(array({', '.join(exprs)}) AS array<double>)")


def _tree_input_exprs(features: Sequence[str]) -> list[str]:
    return [
        *features,
        *(f"rint(({expr}) / {DESCRIPTOR_STEP})" for expr in descriptor_exprs(features)),
    ]


def tree_inputs(features: Sequence[str]) -> Column:
    return to_double_array(_tree_input_exprs(features))


def is_validation(validation_share: float) -> Column:
    """Flag the last ``validation_share`` of the training periods and all later ones. Requires joined profiles."""
    return F.col("step_no") > floor_share(F.col("last_step"), 1 - validation_share)


@dataclass(frozen=True)
class AggregatedExamples:
    """Distinct input vectors, each with the relative demand, baseline units and count of the periods that share it.

    ``n_periods`` counts the training periods, and ``n_held_back`` counts those in rows flagged ``is_validation``.
    """

    rows: DataFrame
    n_periods: int
    n_held_back: int


def _winsorize_tree_inputs(
    periods: DataFrame, features: Sequence[str], leaf_share: float
) -> Column:
    """Clip ``tree_inputs`` to the ``leaf_share`` and ``1 - leaf_share`` quantiles. Leaves hold at least that fraction
    of the periods, so no split can isolate a smaller tail, and clipping leaves far fewer distinct inputs.
    """
    cols = [F.expr(expr).cast("double") for expr in _tree_input_exprs(features)]
    bounds = periods.agg(
        *[F.percentile(col, [leaf_share, 1 - leaf_share]) for col in cols]
    ).first()
    if bounds[0] is None:
        return tree_inputs(features)
    return F.array(
        [
            F.least(F.greatest(col, F.lit(low)), F.lit(high))
            for col, (low, high) in zip(cols, bounds)
        ]
    )


def _aggregate_examples(
    profiled_df: DataFrame,
    features: Sequence[str],
    validation_share: float,
    leaf_share: float,
) -> AggregatedExamples:
    """Aggregate training periods with identical inputs, since no tree can distinguish them.

    Inputs depend only on the day, the country and a few rounded descriptors, so the example count soon plateaus as
    series are added. Labels and weights are rounded to binary fractions, which sum exactly, so ties between splits
    resolve the same way in every run.
    """
    agg_exprs = [
        "rint(sum(units) / sum(usual) * 1024) / 1024 AS label",
        "ceil(sum(usual) * 64) / 64 AS weight",
    ]
    periods = profiled_df.where("usual > 0")
    inputs = (
        _winsorize_tree_inputs(periods, features, leaf_share)
        if leaf_share
        else tree_inputs(features)
    )
    group_keys = {"inputs": inputs, "is_validation": is_validation(validation_share)}
    grouped = periods.withColumns(group_keys).groupBy(*group_keys)
    aggregated_df = materialize(
        grouped.agg(*map(F.expr, agg_exprs), F.count("*").alias("n_periods"))
    )
    sums = [
        f"coalesce(sum(n_periods) FILTER (WHERE {cond}), 0)"
        for cond in ("NOT is_validation", "is_validation")
    ]
    n_examples, *n_periods = aggregated_df.selectExpr("count(*)", *sums).first()
    sorted_df = repartition_deterministically(
        aggregated_df, list(group_keys), n_examples
    )
    return AggregatedExamples(
        sorted_df.withColumn("features", array_to_vector("inputs")).drop("inputs"),
        *n_periods,
    )


class TrainingSet:
    """Training periods joined to their series profiles. Models that are fitted concurrently share its DataFrames."""

    def __init__(self, periods: DataFrame):
        self.profiles = materialize(build_series_profiles(periods))
        self.described = join_profiles(periods, self.profiles)
        self._pooled: dict[tuple, AggregatedExamples] = {}
        self._locks: dict[tuple, Lock] = {}

    def pooled(
        self,
        features: Sequence[str],
        validation_share: float = 0,
        leaf_share: float = 0,
    ) -> AggregatedExamples:
        cache_key = (*features, validation_share, leaf_share)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._pooled:
                self._pooled[cache_key] = _aggregate_examples(
                    self.described, features, validation_share, leaf_share
                )
            return self._pooled[cache_key]
