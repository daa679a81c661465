"""Turning columns into model inputs. Vocabularies stay in tables, so they may be of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.operators.joins import add_lookups
from demandlake.operators.ranking import number_rows
from demandlake.scratch import materialize_splits


def build_min_max_exprs(
    fitted_on: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Expressions that map each column's range in ``fitted_on`` to 0..1; a null or a constant gives 0."""
    ranges = fitted_on.agg(
        *[F.array(F.min(name), F.max(name)) for name in columns]
    ).first()

    def scaled(name: str, low, high) -> Column:
        # Means of equal values can differ in their last bit; such a column is still constant.
        if low is None or math.isclose(low, high, rel_tol=1e-13):
            return F.lit(0.0)
        return F.coalesce((F.col(name) - low) / (high - low), F.lit(0.0))

    return {name: scaled(name, *bounds) for name, bounds in zip(columns, ranges)}


def add_label_codes(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<column>_code``, a text's place among the column's sorted values, and count those values."""
    values = (
        rows.unpivot([], list(columns), "column", "value")
        .where("value IS NOT NULL")
        .distinct()
    )
    numbered = number_rows(values, ["column", "value"])
    spans = numbered.groupBy("column").agg(F.min("position"), F.count("*")).collect()
    spans = {column: (first, size) for column, first, size in spans}
    n_values, codes = {}, {}
    for name, own in materialize_splits(numbered, "column", columns).items():
        first, n_values[name] = spans.get(name, (0, 0))
        codes[name] = own.selectExpr(
            f"value AS {name}", f"int(position - {first}) AS {name}_code"
        )
    return add_lookups(rows, codes.values()), n_values


def one_hot(code: str, n_values: int) -> Column:
    """An array of ``n_values`` zeros with a 1 at the code's place."""
    return F.expr(
        f"concat(array_repeat(0, {code}), array(1), array_repeat(0, {n_values} - {code} - 1))"
    )


def add_one_hot_vectors(coded: DataFrame, n_values: Mapping[str, int]) -> DataFrame:
    """Add ``<column>_flags``, a sparse one-hot vector, for these columns of ``with_codes``. It runs no job."""
    for name, n in n_values.items():
        coded = coded.withMetadata(
            f"{name}_code", {"ml_attr": {"type": "nominal", "num_vals": max(n, 1)}}
        )
    codes, flags = (
        [f"{name}_{suffix}" for name in n_values] for suffix in ("code", "flags")
    )
    return (
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False)
        .fit(coded)
        .transform(coded)
    )
