"""Tests for co-training accuracy and calibration on held-out documents."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.llm import queries
from demandlake.llm.cotraining import (
    CoTrainingSettings,
    cotrain,
    build_document_views,
    score_quality,
)
from demandlake.llm.fitting import (
    fit_logistic,
    sample_labelled_documents,
    sample_groups,
    sigmoid,
)
from tests.llm.corpus import (
    make_junk_text,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, quality int"
ONE_ROUND = CoTrainingSettings(rounds=1)


def test_logistic_regression_recovers_known_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 3))
    targets = sigmoid(features @ [2, -1, 0] + 0.5)
    assert fit_logistic(features, targets, np.ones(500), 1e-6) == pytest.approx(
        [2, -1, 0, 0.5], abs=1e-2
    )


def test_sampling_respects_group_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        "id", F.when(F.col("id") < 3, "few").otherwise("many").alias("kind")
    )
    first, second = (
        collect_sorted_tuples(
            sample_groups(
                input_df,
                F.col("kind"),
                {"few": 10, "many": 20, "absent": 5},
                F.col("id"),
            )
        )
        for input_df in (df, df.repartition(3))
    )
    assert (
        first == second
        and sorted(kind for _, kind in first) == ["few"] * 3 + ["many"] * 20
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    docs, labels = (
        queries.read(spark, small_dir, table) for table in ("documents", "labels")
    )
    views = build_document_views(docs)
    model = cotrain(
        views,
        labels.where("doc_id % 3 > 0"),
        CoTrainingSettings(rounds=2, per_round=100),
    )
    scored = (
        score_quality(views, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert (scored.kept == scored.quality).mean() > 0.98
    assert ((scored.quality_score - scored.quality) ** 2).mean() < 0.01
    assert {
        (exchange.round, exchange.teacher)
        for exchange in model.exchanges
        if exchange.n_good + exchange.n_bad
    } >= {
        (1, "content"),
        (2, "content"),
        (2, "metadata"),
    }


def test_cotraining_generalizes_to_unlabelled_junk_patterns(spark):
    """Only menus are labelled as bad. Their site also shouts, and that is how shouting elsewhere is found out."""
    rng = random.Random(0)
    specs_by_kind = {
        "labelled good": (120, prose, "library"),
        "labelled menu": (
            120,
            lambda n, n_words: make_junk_text(3 * n, n_words),
            "farm",
        ),
        "good": (300, prose, "library"),
        "shouting": (
            300,
            lambda n, n_words: prose(n, n_words).upper().replace(" ", "! "),
            "farm",
        ),
        "good elsewhere": (50, prose, "blog"),
        "shouting elsewhere": (
            50,
            lambda n, n_words: prose(n, n_words).upper().replace(" ", "! "),
            "blog",
        ),
    }
    doc_specs = [
        (kind, make_text, source)
        for kind, (count, make_text, source) in specs_by_kind.items()
        for _ in range(count)
    ]
    rows = [
        (n, make_text(n, rng.randint(60, 200)), "en", source, kind)
        for n, (kind, make_text, source) in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, kind string")
    labels = spark.createDataFrame(
        [(n, int(n < 120)) for n in range(240)], LABEL_SCHEMA
    )
    views = build_document_views(docs)

    def compute_keep_rates(rounds: int) -> dict:
        scored = score_quality(
            views,
            cotrain(views, labels, CoTrainingSettings(rounds=rounds, confidence=0.9)),
        )
        return dict(
            scored.join(docs, "doc_id")
            .groupBy("kind")
            .agg(F.avg(F.col("kept").cast("int")))
            .collect()
        )

    baseline = compute_keep_rates(0)
    cotrained = compute_keep_rates(1)
    assert (
        baseline["shouting elsewhere"] > 0.8 and cotrained["shouting elsewhere"] < 0.1
    )
    assert cotrained["good elsewhere"] > 0.95


def make_topic_text(
    seed: int, topic: int, n_words: int = 60, vocabulary: int = 1500
) -> str:
    """Generate text from one of two disjoint synthetic vocabularies with the same word length and alphabet."""
    word_ids = random.Random(seed).choices(range(topic, 2 * vocabulary, 2), k=n_words)
    return " ".join(
        "".join(random.Random(word_id).choices("bdegiklmnoprstu", k=7))
        for word_id in word_ids
    )


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    docs = spark.createDataFrame(
        [(n, make_topic_text(n, n % 2), "en", "web") for n in range(600)],
        DOCUMENT_SCHEMA,
    )
    views = build_document_views(docs)
    model = cotrain(
        views,
        spark.createDataFrame([(n, n % 2) for n in range(200)], LABEL_SCHEMA),
        ONE_ROUND,
    )
    unlabelled = score_quality(views, model).where("doc_id >= 200").toPandas()
    assert (unlabelled.kept == unlabelled.doc_id % 2).all()


def test_rolls_back_round_that_increases_held_out_loss(spark):
    """Each site's unlabelled pages have the opposite class to its labelled ones, so both views give bad pseudo-labels."""
    sites = ["farm", "library"] * 100 + ["library", "farm"] * 200
    rows = [
        (n, make_topic_text(n, n % 2, vocabulary=100), "en", site)
        for n, site in enumerate(sites)
    ]
    views = build_document_views(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    baseline, cotrained = (
        cotrain(
            views, labels, CoTrainingSettings(rounds=n, per_round=300, confidence=0.8)
        )
        for n in (0, 1)
    )
    assert [
        (exchange.n_good + exchange.n_bad, exchange.kept)
        for exchange in cotrained.exchanges
    ] == [(300, False)] * 2
    assert collect_sorted_tuples(
        score_quality(views, cotrained)
    ) == collect_sorted_tuples(score_quality(views, baseline))


def reference_log_odds(
    features: np.ndarray, train_indices: list[int], targets, weights, penalty: float
) -> np.ndarray:
    """Fit a dense ridge logistic regression on ``train_indices`` by Newton's method; return log-odds for all rows."""
    features = np.column_stack([features, np.ones(len(features))])
    x_train = features[train_indices]
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probs = sigmoid(x_train @ coefficients)
        hessian = x_train.T * (
            weights * probs * (1 - probs)
        ) @ x_train + penalty * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, x_train.T @ (weights * (probs - targets)) + penalty * coefficients
        )
    return features @ coefficients


def test_scores_match_single_node_reference(spark):
    rng = random.Random(1)
    n_docs = 300
    n_labelled = 120
    true_labels = np.arange(n_docs) % 2
    texts = [
        f"{make_topic_text(n, n % 2, 12, 40)} {make_topic_text(-n, rng.randrange(2), n % 17, 40)}"
        for n in range(n_docs)
    ]
    rows = [
        (
            n,
            texts[n],
            "en",
            ["farm", "library"][n % 2] if rng.random() < 0.6 else "blog",
        )
        for n in range(n_docs)
    ]
    settings = CoTrainingSettings(rounds=1, confidence=0.8, loss_tolerance=np.inf)
    views = build_document_views(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(n_labelled)], LABEL_SCHEMA
    )
    shuffled_rows = (
        sample_labelled_documents(views, labels, n_labelled)
        .orderBy(F.xxhash64("key", "good"))
        .collect()
    )
    held_out_ids = [row.key.doc_id for row in shuffled_rows[3::4]]
    train_ids = sorted(set(range(n_labelled)) - set(held_out_ids))
    view_rows = [row.views for row in views.orderBy("key.doc_id").collect()]

    def build_features(
        dense_field: str, sparse_indices: list[list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        active_indices = sorted(set().union(*sparse_indices))
        counts = np.array(
            [
                [doc_indices.count(index) for index in active_indices]
                for doc_indices in sparse_indices
            ],
            float,
        )
        return (
            np.array(
                [np.frombuffer(row[dense_field], "<f2") for row in view_rows], float
            ),
            counts,
        )

    style, word_counts = build_features(
        "style",
        [
            [zlib.crc32(word) % 2**18 for word in text.encode().split()]
            for text in texts
        ],
    )
    content = style, word_counts / np.linalg.norm(word_counts, axis=1, keepdims=True)
    metadata = build_features("page", [row["fields"] for row in view_rows])

    def fit_and_calibrate(
        view: tuple[np.ndarray, np.ndarray], teacher_log_odds: np.ndarray
    ) -> np.ndarray:
        pseudo_labelled_ids = [
            n
            for n in range(n_labelled, n_docs)
            if sigmoid(abs(teacher_log_odds[n])) >= settings.confidence
        ]
        features = np.column_stack(
            [view[0] - view[0][train_ids + pseudo_labelled_ids].mean(axis=0), view[1]]
        )
        weights = np.repeat(
            [1, settings.pseudo_label_weight],
            [len(train_ids), len(pseudo_labelled_ids)],
        )
        targets = np.append(
            true_labels[train_ids], teacher_log_odds[pseudo_labelled_ids] > 0
        )
        log_odds = reference_log_odds(
            features,
            train_ids + pseudo_labelled_ids,
            targets,
            weights,
            settings.penalty,
        )
        n_bad, n_good = np.bincount(true_labels[held_out_ids])
        smoothed_targets = np.where(
            true_labels[held_out_ids], (n_good + 1) / (n_good + 2), 1 / (n_bad + 2)
        )
        return reference_log_odds(log_odds, held_out_ids, smoothed_targets, 1, 1e-3)

    content_log_odds, metadata_log_odds = (
        fit_and_calibrate(view, np.zeros(n_docs)) for view in (content, metadata)
    )
    expected = sigmoid(
        fit_and_calibrate(content, metadata_log_odds)
        + fit_and_calibrate(metadata, content_log_odds)
    )
    model = cotrain(views, labels, settings)
    assert all(exchange.n_good and exchange.n_bad for exchange in model.exchanges)
    scores = score_quality(views, model).orderBy("doc_id").toPandas().quality_score
    assert scores.to_numpy() == pytest.approx(expected, abs=1e-3)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, make_junk_text(n) if n % 2 else prose(n), "en", "web") for n in range(80)
    ]
    edge_cases = [
        (None, prose(-1), None, None),
        (90, make_junk_text(1), None, "web"),
        (90, make_junk_text(1), None, "web"),
        (91, None, "", ""),
    ]
    edge_cases += [(92, "", "en", "web"), (93, make_junk_text(2, 300_000), "en", "web")]
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (4, 0),
        (999, 1),
    ]
    views = build_document_views(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_cases, DOCUMENT_SCHEMA)
        )
    )
    model = cotrain(
        views,
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
        ONE_ROUND,
    )
    scored = score_quality(views, model)
    assert scored.where("quality_score BETWEEN 0 AND 1").count() == len(
        rows + edge_cases
    )
    predictions = collect_sorted_tuples(
        scored.where("doc_id IS NULL OR doc_id IN (90, 93)"), "doc_id", "kept"
    )
    assert predictions == [(90, False), (90, False), (93, False), (None, True)]


def test_empty_tables(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    settings = replace(ONE_ROUND, metadata_columns=())
    for rows, expected in (
        ([], []),
        ([(1, "text", "en", "web")], [(1, 0.5, 0.5, 0.5, True)]),
    ):
        views = build_document_views(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), settings
        )
        assert (
            collect_sorted_tuples(
                score_quality(views, cotrain(views, empty_labels, settings))
            )
            == expected
        )
