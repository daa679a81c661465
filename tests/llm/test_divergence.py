"""Tests comparing the source audit with a brute-force Python implementation and its reference SQL."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlake.llm import divergence, queries, run_lengths
from demandlake.llm.divergence import run_length_encode, compute_source_divergence
from demandlake.llm.queries_sql import SOURCE_AUDIT
from tests.llm.corpus import prose, collect_sorted_tuples, with_conflicting_columns
from tests.support import assert_same_rows


def corpus(spark, rows):
    return spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).coalesce(3)


def brute_force_divergence(rows, min_documents=3, top_terms=200) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def compute_smoothed_shares(counts, vocabulary):
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    docs = [(lang or "", source or "", tokenize(text)) for lang, source, text in rows]
    result = []
    for lang in {doc[0] for doc in docs}:
        doc_freq, counts = Counter(), {}
        for _, source, terms in (doc for doc in docs if doc[0] == lang):
            doc_freq.update(set(terms))
            counts.setdefault(source, Counter()).update(terms)
        vocabulary = [term for term, n in doc_freq.items() if n >= min_documents]
        overall = compute_smoothed_shares(sum(counts.values(), Counter()), vocabulary)
        by_source = {
            source: compute_smoothed_shares(source_counts, vocabulary)
            for source, source_counts in counts.items()
        }
        for source, p in by_source.items():
            others = {other: q for other, q in by_source.items() if other != source}
            pairs = [
                (other, sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary))
                for other, q in others.items()
            ]
            overrepresented = [
                t for t in vocabulary if counts[source][t] and p[t] > overall[t]
            ]
            terms = [
                (t, (p[t] - overall[t]) ** 2 // overall[t]) for t in overrepresented
            ]
            for part, items, limit in [
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ]:
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[
                    :limit
                ]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result, key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    sources = ["hot"] * 5 + ["a", "b", "é", "Z", "", None]
    regular_rows = [
        (
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            prose(n, rng.randint(1, 90)),
        )
        for n in range(150)
    ]
    edge_cases = [
        ("en", "silent", None),
        ("en", "digits", "12 34 !"),
        ("en", "a", ""),
        ("de", "long", prose("long", 40_000)),
    ]
    edge_cases += [("en", "b", "ÉCOLE École ÉcOLE x_y x9y ａ 𝐚")] * 3
    edge_cases += [
        ("bare", "one", "only here"),
        ("bare", "two", None),
        *[("alone", "one", "same words")] * 3,
    ]
    return (
        regular_rows
        + edge_cases
        + [("tie", source, "equal texts") for source in ("𝐚", "ａ", "b")]
    )


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2))))
def test_intersected_runs_reconstruct_both_columns(values):
    a, b = np.array(values, np.int64).reshape(-1, 2).T
    (ends_a, values_a), (ends_b, values_b) = run_lengths.encode(a), run_lengths.encode(
        b
    )
    runs_a, runs_b, lengths = run_lengths.intersect_runs(ends_a, ends_b)
    assert (
        list(
            zip(
                np.repeat(values_a[runs_a], lengths),
                np.repeat(values_b[runs_b], lengths),
            )
        )
        == values
    )
    assert len(lengths) == len({*ends_a, *ends_b})


@pytest.mark.parametrize("sizes", [{}, {"block_terms": 37, "tile_sources": 2}])
def test_matches_brute_force_regardless_of_block_and_tile_size(spark, rows, sizes):
    assert collect_sorted_tuples(
        compute_source_divergence(
            with_conflicting_columns(corpus(spark, rows)), **sizes
        )
    ) == brute_force_divergence(rows)


def test_respects_min_document_frequency_and_top_terms_limit(spark, rows):
    assert collect_sorted_tuples(
        compute_source_divergence(corpus(spark, rows[:60]), 1, 5)
    ) == brute_force_divergence(rows[:60], 1, 5)


def test_sorting_vocabulary_reduces_run_count(spark):
    """Terms cycle through three profiles, so sorting by term would produce runs of length two at most."""
    profile = "array(struct(binary(string(id % 3)) AS source, 1L AS count))"
    terms = spark.range(3000).selectExpr(
        "binary('en') AS lang", "binary(string(id)) AS term", f"{profile} AS profile"
    )
    assert run_length_encode(terms).agg(F.sum(F.size("ends"))).first()[0] < 30


def test_smoothed_shares_are_exact_for_large_counts(spark):
    count, total = 7 * 10**12 + 1, 9 * 10**12 + 7
    share_df = spark.sql(f"SELECT {count} AS n, {total} AS m").select(
        divergence._smoothed_share("n", "m")
    )
    assert (
        share_df.first()[0]
        == divergence._smoothed_run_shares(np.array([count]), total)[0]
        == 1 + 10**9 * (count + 1) // total
    )


def test_empty_corpus_returns_no_rows_and_empty_texts_return_only_pairs(spark):
    assert compute_source_divergence(corpus(spark, [])).count() == 0
    empty_text_rows = [("en", "a", None), ("en", "b", "")]
    assert collect_sorted_tuples(
        compute_source_divergence(corpus(spark, empty_text_rows))
    ) == brute_force_divergence(empty_text_rows)


def test_source_audit_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'"
    )
    assert_same_rows(
        queries.source_audit(spark, small_dir).toArrow(),
        connection.sql(SOURCE_AUDIT).to_arrow_table(),
    )
