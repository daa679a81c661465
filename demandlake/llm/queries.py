"""Corpus queries with default settings. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import cotraining, importance, packing
from demandlake.llm.decontamination import with_benchmark_matches
from demandlake.llm.divergence import compute_source_divergence
from demandlake.llm.licenses import scan_licenses
from demandlake.llm.line_quality import evaluate_document_quality, train_line_model
from demandlake.llm.repeats import PASSAGE_BYTES, remove_repeats
from demandlake.llm.simhash import find_near_duplicate_groups
from demandlake.llm.toxicity import score_toxicity, train_toxicity_model
from demandlake.llm.url_rules import (
    ALLOW,
    BLOCK,
    KEYWORD_BLOCK_RULES,
    UrlRule,
    classify_urls,
)

SITE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
PAD_ID = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, using classifiers co-trained on the labelled ones."""
    views = cotraining.build_document_views(read(spark, data_dir, "documents"))
    return cotraining.score_quality(
        views, cotraining.cotrain(views, read(spark, data_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder.

    A fifty-word passage can be shorter than that, so the cleaned ``text`` has all 250-byte duplicates removed.
    """
    return remove_repeats(
        _read_texts(spark, data_dir), passage_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.col("n_passage_bytes") > 0).alias("has_repeated_passage"),
        "n_passage_bytes",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the site ``rule`` that matches its raw URL, or by a ``fallback`` if none does.

    The fallback is a site rule or blocked-host pattern that matches the normalized URL.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    normalized = classify_urls(pages, SITE_RULES + KEYWORD_BLOCK_RULES, normalize=True)
    classified = classify_urls(
        normalized.selectExpr(
            "page_id", "url", "rule AS fallback", "verdict AS otherwise"
        ),
        SITE_RULES,
    )
    verdict_expr = "nvl2(rule, verdict, otherwise) AS verdict"
    fallback_expr = "nvl2(rule, NULL, fallback) AS fallback"
    return classified.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, fallback_expr
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share, and whether it passes the quality filter."""
    docs = _read_texts(spark, data_dir)
    evaluated = evaluate_document_quality(
        docs, train_line_model(docs, read(spark, data_dir, "labels"))
    )
    return evaluated.withColumn(
        "n_boilerplate_lines", F.size("boilerplate_lines")
    ).drop("text", "boilerplate_lines")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the offsets and wording differences of each notice."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "findings"
    )


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    return packing.tokenize_and_split(
        docs, tokenizer_json, END_OF_DOCUMENT_ID, by_word=True
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = _pieces(docs, tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the padded token sequences that ``sequence_layout`` describes (see ``build_sequences``)."""
    return packing.build_sequences(
        packing.assign_sequences(_pieces(docs, tokenizer_dir)), PAD_ID
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(_read_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and their minimum edit distance."""
    return with_benchmark_matches(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_min("matches.distance").alias("least_distance"),
        "matches",
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 200 most overrepresented terms."""
    return compute_source_divergence(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. Labels of the ``held_out`` 20% are reserved for testing."""
    docs = _read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(docs, read(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its ``rank`` if it is in the 25% importance sample."""
    weights = importance.compute_importance_weights(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return importance.sample_by_importance(weights).select(
        "key.doc_id", "n_features", "weight", "score", "rank"
    )
