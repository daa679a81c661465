from itertools import combinations

import pytest
from demandlake.queries import folds
from tests.support import connect_duckdb


def _repeats_are_independent(assignments) -> bool:
    by_repeat = assignments.pivot(index="line_id", columns="repeat_no", values="fold")
    return all(
        0.25 < (by_repeat[a] == by_repeat[b]).mean() < 0.42
        for a, b in combinations(range(3), 2)
    )


def test_repeated_folds_are_balanced_and_random(spark, tiny_dir):
    assignments = (
        folds.repeated_kfold(spark, tiny_dir).toPandas().sort_values("line_id")
    )
    [(n_lines,)] = (
        connect_duckdb(tiny_dir)
        .sql("SELECT count(DISTINCT line_id) FROM cabinet_transactions")
        .fetchall()
    )
    for _, repeat in assignments.groupby("repeat_no"):
        assert repeat.groupby("fold").size().tolist() == [
            n_lines // 3 + (fold < n_lines % 3) for fold in range(3)
        ]
        assert 0.25 < (repeat.fold.diff() == 0).mean() < 0.42
    assert _repeats_are_independent(assignments)


def test_stratified_folds_are_balanced_per_class_and_overall(spark, tiny_dir):
    assignments = folds.stratified_kfold(spark, tiny_dir).toPandas()
    for group_keys in (["repeat_no"], ["repeat_no", "sale_hour"]):
        fold_sizes = (
            assignments.groupby([*group_keys, "fold"]).size().unstack(fill_value=0)
        )
        assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert _repeats_are_independent(assignments)
