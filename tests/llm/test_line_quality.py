"""Tests for line quality: CRF labelling against brute force, metrics against plain Python, and held-out accuracy."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import line_quality, queries
from demandlake.llm.crf import ChainCrf, negative_log_likelihood
from demandlake.llm.line_quality import (
    PRIOR_CRF,
    evaluate_document_quality,
    train_line_model,
)
from demandlake.llm.lines import Lines
from tests.llm.corpus import (
    documents,
    make_junk_text,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def score_label_sequence(labels, scores, transitions) -> float:
    return np.dot(labels, scores) + sum(
        transitions[a][b] for a, b in pairwise(map(int, labels))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a#é😀\xa0\x1c \t\r\n\x0b", "a b c ", "a\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_line_metrics_match_reference(texts):
    lines = Lines(pa.array(["before", *texts]).cast(pa.binary())[1:])
    counts = [
        lines.counts[name]
        for name in ("words", "chars", "symbols", "duplicates", "repeat_words")
    ]
    assert list(zip(*map(lines.per_text, counts))) == list(map(plain_measures, texts))


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=1 + seed % 8).tolist()
    transitions = rng.normal(size=(2, 2)).tolist()
    best_labels = max(
        product([False, True], repeat=len(scores)),
        key=lambda labels: score_label_sequence(labels, scores, transitions),
    )
    assert ChainCrf((), transitions).decode(scores) == list(best_labels)


def test_viterbi_labels_ties_as_content():
    assert ChainCrf((), ((0, 0), (0, 0))).decode([0.0, 0.0]) == [True, True]


def test_negative_log_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    positions = np.array([0, 1, 2, 0, 0, 1, 2, 3, 4])

    def brute_force_nll(parameters: np.ndarray) -> float:
        total = 0.0
        transitions = parameters[3:].reshape(2, 2)
        for rows in (slice(0, 3), slice(3, 4), slice(4, 9)):
            scores = features[rows] @ parameters[:3]
            path_scores = [
                score_label_sequence(path, scores, transitions)
                for path in product([0, 1], repeat=len(scores))
            ]
            total += np.logaddexp.reduce(path_scores) - score_label_sequence(
                labels[rows], scores, transitions
            )
        return total

    point = rng.normal(size=7)
    loss, gradient = negative_log_likelihood(point, features, labels, positions)
    numerical_gradient = [
        (brute_force_nll(point + step) - brute_force_nll(point - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss == pytest.approx(brute_force_nll(point)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_short_line_gets_label_of_adjacent_lines(spark):
    paragraphs = [prose(n, 30).replace("\n", " ") for n in range(2)]
    menu = ["Home | News | Shop", "Help | Jobs | Map"]
    quality_df = evaluate_document_quality(
        documents(spark, ["\nOverview\n".join(paragraphs), "\nOverview\n\n".join(menu)])
    )
    assert collect_sorted_tuples(quality_df, "doc_id", "boilerplate_lines") == [
        (0, []),
        (1, [0, 1, 3]),
    ]


def test_training_improves_on_prior_and_is_deterministic(spark):
    texts = [
        prose(n).replace(".", "").lower() if n % 2 else prose(n) for n in range(200)
    ]
    docs = documents(spark, texts)
    labels = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(150)], "doc_id long, quality int"
    )
    held_out_docs = docs.where("doc_id >= 150")
    expected = [(n, n % 2 == 0) for n in range(150, 200)]
    model = train_line_model(docs, labels, max_sequences=120)
    assert (
        collect_sorted_tuples(
            evaluate_document_quality(held_out_docs, model), "doc_id", "kept"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            evaluate_document_quality(held_out_docs), "doc_id", "kept"
        )
        != expected
    )
    assert (
        train_line_model(
            with_conflicting_columns(docs).repartition(7), labels, max_sequences=120
        )
        == model
    )


def test_predictions_match_labels_for_held_out_documents_passing_base_rules(
    spark, small_dir
):
    docs, labels = (
        queries.read(spark, small_dir, table) for table in ("documents", "labels")
    )
    quality_df = evaluate_document_quality(
        docs, train_line_model(docs, labels.where("doc_id % 2 = 0"))
    ).where("NOT base_failed")
    outcomes = (
        quality_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .select("quality", "kept")
        .distinct()
    )
    assert collect_sorted_tuples(outcomes) == [(0, False), (1, True)]


# Synthetic navigation menu lines.
MENU = (
    "Home/About us/Our products/Latest news/Contact the team/Sign in/Create an account/Privacy policy/Terms of use/"
    "Accept all cookies/Cookie settings/Careers/Press room/Help centre/Site map/Follow us/Back to top/Gift cards/"
    "Store finder/Track your order/Returns and refunds/Student discount/Change language/Download the app"
).split("/")


def test_drops_menu_page_and_flags_header_and_footer_lines(spark, small_dir):
    docs, labels = (
        queries.read(spark, small_dir, table) for table in ("documents", "labels")
    )
    paragraphs = [prose(n, 50).replace("\n", " ") for n in range(3)]
    pages = documents(
        spark, ["\n".join(MENU), "\n".join([*MENU[:4], *paragraphs, *MENU[7:10]])]
    )
    for model in (PRIOR_CRF, train_line_model(docs, labels)):
        actual = collect_sorted_tuples(
            evaluate_document_quality(pages, model),
            "doc_id",
            "base_failed",
            "kept",
            "boilerplate_lines",
        )
        assert actual == [
            (0, False, False, list(range(24))),
            (1, False, True, [0, 1, 2, 3, 7, 8, 9]),
        ]


def test_kept_flag_matches_brute_force_decoding(spark):
    rng, expected = np.random.default_rng(1), []
    candidate_lines = [
        *MENU[:6],
        *(make_junk_text(n, 30).replace("\n", " ") for n in range(3)),
        *(prose(n, 12) for n in range(6)),
    ]
    texts = [
        "\n".join(rng.choice(candidate_lines, 7, replace=False)) for _ in range(30)
    ]
    for doc_id, text in enumerate(texts):
        scores = (
            line_quality._features(Lines(pa.array([text.encode()]))) @ PRIOR_CRF.weights
        )
        label_sequences = product([0, 1], repeat=len(scores))
        best_labels = max(
            label_sequences,
            key=lambda labels: score_label_sequence(
                labels, scores, np.array(PRIOR_CRF.transitions)
            ),
        )
        char_counts = np.array(
            [len(line.replace(" ", "")) for line in text.split("\n")]
        )
        expected.append(
            (
                doc_id,
                len(text.split()) >= 50
                and bool(2 * char_counts @ best_labels >= char_counts.sum()),
            )
        )
    assert collect_sorted_tuples(
        evaluate_document_quality(documents(spark, texts)), "doc_id", "kept"
    ) == sorted(expected, key=repr)
    assert {kept for _, kept in expected} == {False, True}


def test_metrics_and_flags_for_edge_case_rows(spark):
    fifty_word_text = " ".join(
        f"word{chr(97 + n % 26) * (1 + n // 26)}" for n in range(50)
    )
    words = prose(9, 400).split()
    cases = [
        ((1, prose(1)), False, True),
        ((1, prose(1)), False, True),
        ((None, make_junk_text(1)), False, False),
        ((2, f"{make_junk_text(0, 40)}\n{prose(2, 100)}"), False, True),
        ((3, f"{make_junk_text(0, 100)}\n{prose(2, 40)}"), False, False),
        ((4, None), True, False),
        ((5, ""), True, False),
        ((6, fifty_word_text), False, True),
        ((7, fifty_word_text.rpartition(" ")[0]), True, False),
        ((8, " ".join(words[:75] + words[:25])), False, True),
        ((9, " ".join(words[:74] + words[:25])), True, False),
        ((10, "again and again\n" * 200_000), True, False),
    ]
    docs = with_conflicting_columns(documents(spark, [row for row, *_ in cases]))
    expected = [(row[0], *plain_measures(row[1]), *flags) for row, *flags in cases]
    assert collect_sorted_tuples(
        evaluate_document_quality(docs),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    ) == sorted(expected, key=repr)


def test_handles_empty_input_and_invalid_labels(spark):
    labels = spark.createDataFrame(
        [(0, None), (None, 1), (1, 0), (1, 1), (2, 7), (9, 1)],
        "doc_id long, quality int",
    )
    assert (
        train_line_model(documents(spark, [prose(0), prose(1), prose(2)]), labels)
        == PRIOR_CRF
    )
    assert (
        evaluate_document_quality(
            documents(spark, []), train_line_model(documents(spark, []), labels)
        ).collect()
        == []
    )
