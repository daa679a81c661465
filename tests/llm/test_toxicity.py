"""Test the toxicity classifier against reference counts and a dense fit, and check its held-out accuracy."""

import random
import zlib
from unittest.mock import Mock

import numpy as np
import pytest

from demandlake.llm import char_grams, queries, toxicity
from demandlake.llm.char_grams import N_SLOTS, count_slots_by_class, gram_slots
from demandlake.llm.toxicity import (
    ToxicityModel,
    compute_log_count_ratios,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import traffic

# Insults made up for the tests.
INSULTS = ["grumwick", "dolthag", "fyxpest"]


def make_text(n: int, n_words: int = 60) -> str:
    words = prose(n, n_words).split(" ")
    rng = random.Random(n)
    if n % 5 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(2)


def reference_counts(texts: list[str], toxic: list[int]) -> np.ndarray:
    counts = np.zeros((2, N_SLOTS), np.int64)
    for text, label in zip(texts, toxic):
        counts[label, gram_slots(text.encode())] += 1
    return counts


TEXTS = [make_text(n) for n in range(300)]
TOXIC = [int(n % 5 == 0) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, TEXTS)),
        labels(spark, list(enumerate(TOXIC))),
    )


def test_each_distinct_ngram_gets_one_slot():
    padded = " abcabc sé ab "
    ngrams = {
        padded[start : start + n]
        for n in range(3, 8)
        for start in range(len(padded) - n + 1)
    }
    assert len(gram_slots("abcabc sé ab".encode())) == len(ngrams)
    assert np.array_equal(
        gram_slots("ABCａbc\nSÉ\tab".encode()), gram_slots("abcabc sé ab".encode())
    )


def test_chunking_preserves_all_ngrams(monkeypatch):
    unchunked_slots = gram_slots(TEXTS[1].encode())
    monkeypatch.setattr(char_grams, "STRETCH_CHARS", 5)
    assert np.array_equal(gram_slots(TEXTS[1].encode()), unchunked_slots)


def test_counts_across_partitions_match_reference(spark):
    rows = [(label, text.encode()) for label, text in zip(TOXIC, TEXTS)] * 2
    examples = spark.createDataFrame(rows, "label int, text binary").repartition(4)
    assert np.array_equal(
        count_slots_by_class(examples), 2 * reference_counts(TEXTS, TOXIC)
    )


def test_log_count_ratios_match_hand_computed_values():
    counts = np.array([[0, 300, 600, 0], [40, 0, 59, 1]])
    slots, ratios = compute_log_count_ratios(counts)
    assert slots.tolist() == [0, 1]
    assert ratios == pytest.approx(
        np.log([(40.2 / 100) / (1.8 / 900), (0.2 / 100) / (301.8 / 900)])
    )
    assert compute_log_count_ratios(counts, max_features=1)[0].tolist() == [0]


def test_model_matches_dense_newton_fit(spark, model):
    slots, ratios = compute_log_count_ratios(reference_counts(TEXTS, TOXIC))
    features = np.array(
        [[*np.isin(slots, gram_slots(text.encode())) * ratios, 1] for text in TEXTS]
    )
    penalty = np.diag([1.0] * len(slots) + [0])
    weights = np.zeros(len(slots) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - TOXIC) + penalty @ weights
        )
    scored = score_toxicity(documents(spark, TEXTS), model).orderBy("doc_id").collect()
    assert np.array_equal(model.slots, slots)
    assert [row.score for row in scored] == pytest.approx(probabilities, abs=0.002)


def test_classifies_unseen_texts_including_inflected_insults_and_long_documents(
    spark, model
):
    unseen_rows = [(n, make_text(n)) for n in range(1000, 1100)]
    unseen_rows += [
        (5, prose(1, 30_000) + " DOLTHAGS!"),
        (10, "you grumwicky one"),
        (1, prose(1, 30_000)),
    ]
    predictions = collect_sorted_tuples(
        score_toxicity(documents(spark, unseen_rows), model), "doc_id", "predicted"
    )
    assert all(predicted == (doc_id % 5 == 0) for doc_id, predicted in predictions)


def test_scores_null_empty_and_duplicate_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "fyxpest"), (3, "fyxpest"), (3, "fyxpest")]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_toxicity(docs, model)
    assert collect_sorted_tuples(scored, "doc_id", "predicted") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (None, 1),
    ]
    assert (
        len(scored.columns) == len(docs.columns)
        and scored.where("score BETWEEN 0 AND 1").count() == 5
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_training_ignores_duplicates_tied_votes_and_invalid_labels(
    spark, model, nothing_fits_a_broadcast
):
    duplicates = [(1000 + n, TEXTS[0]) for n in range(200)]
    docs = documents(
        spark,
        [
            *enumerate(TEXTS),
            *duplicates,
            (2000, "tied"),
            (2001, "unknown"),
            (None, "nameless"),
        ],
    )
    votes = [
        *enumerate(TOXIC),
        *((n, 1) for n, _ in duplicates),
        (2000, 0),
        (2000, 1),
        (2001, None),
        (2001, 7),
        (None, 1),
    ]
    retrained = train_toxicity_model(docs, labels(spark, votes))
    assert np.array_equal(
        retrained.slots, model.slots
    ) and retrained.weights == pytest.approx(model.weights, abs=1e-4)


@pytest.mark.parametrize(
    ("votes", "score"),
    [([], 0.25), ([(0, 0), (1, 0)], 0.125), ([(0, 1), (1, 1)], 0.625)],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, votes, score):
    docs = documents(spark, TEXTS[:3])
    scored = score_toxicity(docs, train_toxicity_model(docs, labels(spark, votes)))
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 3)


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = documents(spark, TEXTS[:20])
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert collect_sorted_tuples(score_toxicity(docs, loaded)) == collect_sorted_tuples(
        score_toxicity(docs, model)
    )


def test_toxicity_query_predicts_held_out_labels_without_leakage(
    spark, small_dir, tmp_path
):
    true_labels = dict(
        collect_sorted_tuples(
            queries.read(spark, small_dir, "labels"), "doc_id", "toxic"
        )
    )
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scored, scored_flipped = (
        sorted(queries.toxicity_scores(spark, str(data_dir)).collect())
        for data_dir in (small_dir, tmp_path)
    )
    assert [row.score for row in scored] == pytest.approx(
        [row.score for row in scored_flipped], abs=1e-3
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == held_out
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)


def test_feature_vectors_are_not_shuffled_before_fit(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "LogisticRegression", Mock(side_effect=InterruptedError)
    )
    texts = [make_text(n, 600) for n in range(300)]
    with traffic(spark) as training_metrics, pytest.raises(InterruptedError):
        train_toxicity_model(
            documents(spark, texts),
            labels(spark, list(enumerate(TOXIC))),
            min_evidence=0,
        )
    slots, _ = compute_log_count_ratios(
        counts := reference_counts(texts, TOXIC), min_evidence=0
    )
    with traffic(spark) as counting_metrics:
        count_slots_by_class(
            documents(spark, texts).selectExpr(
                "int(doc_id % 5 = 0) AS label", "binary(text) AS text"
            )
        )
    assert (
        0
        < training_metrics["shuffled"]
        < counting_metrics["shuffled"] + 2.5 * counts[:, slots].sum()
    )
