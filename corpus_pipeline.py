"""Turn raw documents into packed training sequences: filter, deduplicate twice, decontaminate and pack.

Each stage takes the session, the previous stage's full output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, whatever their names.
Texts are never truncated, ids may be null or duplicated, and empty input produces empty output.
"""

import argparse
import uuid
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import files
from demandlake.llm.columns import document_key
from demandlake.llm.decontamination import find_contaminated_documents
from demandlake.llm.line_quality import evaluate_document_quality, train_line_model
from demandlake.llm.queries import read, sequence_layout, token_sequences
from demandlake.llm.repeats import PASSAGE_BYTES, remove_repeats
from demandlake.llm.simhash import drop_near_duplicates
from demandlake.operators.joins import join_lookup
from demandlake.scratch import CheckpointChain, materialize, short_lived_scratch
from demandlake.session import build_session, default_setting

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def _with_arrow_batch_limit(stage):
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of documents, and every task holds several copies of a batch.
    Stages are evaluated lazily, so the setting must outlive the call; ``run`` and ``publish`` restore it.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(
            ARROW_BATCH_BYTES_CONF,
            spark.conf.get(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES)),
        )
        return stage(spark, docs, sf_dir)

    return wrapper


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the row (text blanked) in ``row`` to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unnest_row(nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


@_with_arrow_batch_limit
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty ones), repetitive or mostly boilerplate."""
    model = train_line_model(docs, read(spark, sf_dir, "labels"))
    return _unnest_row(evaluate_document_quality(_nest_row(docs), model).where("kept"))


@_with_arrow_batch_limit
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents and identical rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, update ``n_chars``, and drop documents left empty."""
    deduped_df = _unnest_row(remove_repeats(_nest_row(docs), PASSAGE_BYTES)).where(
        "text != ''"
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an exact or near match of a benchmark item; null and empty texts are kept.

    An item that leaked into two documents has already been removed as a repeated passage, but its answer may remain.
    A row is therefore also dropped if a text with the same ``doc_id`` in the source ``documents`` contains an item.
    """
    current_df, original_df = (
        df.select("doc_id", "text") for df in (docs, read(spark, sf_dir, "documents"))
    )
    leaked_keys = find_contaminated_documents(
        current_df.union(original_df), read(spark, sf_dir, "benchmark")
    ).select("key")
    leaked_ids = materialize(
        original_df.select(document_key().alias("key"))
        .join(leaked_keys, "key", "semi")
        .select("key.doc_id")
    )
    id_matches = join_lookup(
        current_df.select("doc_id", document_key().alias("key")),
        leaked_ids,
        ["doc_id"],
        "semi",
    )
    keys_to_drop = materialize(leaked_keys.union(id_matches.select("key")).distinct())
    return _unnest_row(
        join_lookup(
            _nest_row(docs).withColumn("key", document_key()),
            keys_to_drop,
            ["key"],
            "anti",
        )
    )


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences; a null or empty text contributes only its end-of-document token."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result as Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    checkpoints = CheckpointChain(spark)
    with default_setting(spark, ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES)):
        for _, stage in STAGES:
            docs = checkpoints.store(partial(stage, spark, docs, sf_dir))
    return docs


def _build_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return token_sequences(docs)


def _register_output_source(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Record the input path in the output directory so that a run cannot resume from another dataset's stages."""
    marker_path = f"{output_dir}/_source"
    if not files.list_folder(spark, output_dir):
        files.write_text(spark, marker_path, sf_dir)
    elif (
        not files.exists(spark, marker_path)
        or files.read_text(spark, marker_path) != sf_dir
    ):
        raise FileExistsError(
            f"{output_dir} holds something other than a run on {sf_dir}"
        )


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Write each cleaning stage's documents to ``output_dir``, followed by the padded training ``sequences``.

    Each stage is written to a staging directory and renamed on completion, so a restarted run resumes after the last
    completed stage. This assumes unchanged input: use a new output directory for new data. Returns the tables by name.
    """
    _register_output_source(spark, sf_dir, output_dir)
    docs = read(spark, sf_dir, "documents")
    published = {}
    for name, stage in [*STAGES[:-1], ("sequences", _build_token_sequences)]:
        final_dir = f"{output_dir}/{name}"
        staging_dir = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
        if not files.exists(spark, final_dir):
            batch_limit = default_setting(
                spark, ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES)
            )
            with batch_limit, short_lived_scratch(spark), files.temporary_folder(
                spark, staging_dir
            ):
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                files.move(spark, f"{staging_dir}/{name}", final_dir)
        docs = published[name] = spark.read.parquet(final_dir)
    return published


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder, or that of an unfinished run")
    args = parser.parse_args()
    for name, df in publish(build_session(), args.input, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
