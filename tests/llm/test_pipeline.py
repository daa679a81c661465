"""Tests for the pipeline stages, using a synthetic corpus seeded with one case per stage."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandlake.llm import queries
from tests.llm.corpus import (
    make_junk_text,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
ITEM = prose("item", 25)
PASSAGE = prose("passage", 90)
LONG_TEXT = prose("long", 3000)
LONG_BENCHMARK_ITEM = prose("long item", 70)

SEEDED_DOCUMENTS = {
    1: prose(1),
    2: make_junk_text(0),
    3: "Too short.",
    4: LONG_TEXT,
    5: LONG_TEXT,
    6: LONG_TEXT + " More.",
    7: f"{prose(7)}<{PASSAGE}>",
    8: f"[{PASSAGE}]{prose(8)}",
    9: PASSAGE,
    10: f"{prose(10)} {ITEM.replace('a', 'e', 2)}",
    11: f"{prose(11)} {LONG_BENCHMARK_ITEM} The answer is forty two.",
    12: f"{LONG_BENCHMARK_ITEM}\n{prose(12)}",
}


def table(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": table(spark, SEEDED_DOCUMENTS.items()),
        "labels": spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, ITEM), (1, LONG_BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_run_applies_every_stage(spark, data_dir):
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_BYTES_CONF)
    expected_texts = {
        1: SEEDED_DOCUMENTS[1],
        4: LONG_TEXT,
        7: f"{prose(7)}< >",
        8: f"[ ]{prose(8)}",
    }
    expected = queries.sequence_layout(table(spark, expected_texts.items()))
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_tuples(expected)
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_CONF, None) is None


def test_publish_resumes_after_failure_and_sequences_match_layout(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text", F.raise_error(F.lit("stopped on purpose")).cast("string")
        )

    first_stage, *remaining_stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, *((name, failing_stage) for name, _ in remaining_stages)],
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.publish(spark, data_dir, str(tmp_path))
    assert [name for name in STAGES if (tmp_path / name).exists()] == [first_stage[0]]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), *remaining_stages]
    )
    published = corpus_pipeline.publish(spark, data_dir, str(tmp_path))
    clean_docs = published["benchmark_decontamination"]
    sequences = dict(
        collect_sorted_tuples(published["sequences"], "sequence_id", "ids")
    )
    assert collect_sorted_tuples(clean_docs, "doc_id") == [(1,), (4,), (7,), (8,)]
    for piece in queries.sequence_layout(clean_docs).collect():
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )

    with pytest.raises(FileExistsError):
        corpus_pipeline.publish(spark, f"{data_dir}/other", str(tmp_path))


DUPLICATE_TEXT = prose("twin")
EDGE_CASE_ROWS = [
    (1, DUPLICATE_TEXT),
    (1, DUPLICATE_TEXT),
    (1, f"{prose(2)} {ITEM}"),
    (None, prose("huge", 200_000)),
    (3, None),
    (4, ""),
]


@pytest.mark.parametrize(
    "stage, staying",
    [
        ("quality_rules", [0, 1, 2, 3]),
        ("simhash_near_dedup", [0, 2, 3, 4]),
        ("suffix_array_dedup", [2, 3]),
        ("benchmark_decontamination", [0, 1, 3, 4, 5]),
    ],
)
def test_stage_preserves_schema_and_retained_edge_case_rows(
    spark, data_dir, stage, staying
):
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS).withColumn("row", F.lit(1))
    )
    expected = with_conflicting_columns(
        table(spark, [EDGE_CASE_ROWS[i] for i in staying]).withColumn("row", F.lit(1))
    )
    actual = STAGES[stage](spark, docs, data_dir)
    assert actual.dtypes == docs.dtypes and collect_sorted_tuples(
        actual
    ) == collect_sorted_tuples(expected)


def test_packing_includes_every_edge_case_row(spark, data_dir):
    layout = STAGES["packing"](
        spark, with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), data_dir
    )
    assert collect_sorted_tuples(layout.where("start = 0"), "doc_id") == sorted(
        (row[:1] for row in EDGE_CASE_ROWS), key=repr
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert STAGES[stage](spark, table(spark, []), data_dir).collect() == []
