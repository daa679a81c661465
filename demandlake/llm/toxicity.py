"""Toxicity classifier using character n-grams with naive Bayes feature scaling (Wang and Manning, 2012).

Character n-grams need no tokenizer and are robust to inflection and minor misspellings. Each n-gram present in a text
is a logistic regression feature whose value is its log-count ratio between toxic and non-toxic texts, so n-grams that
naive Bayes finds discriminative are regularized less. Statistically insignificant ratios are treated as zero: a long
page has many thousands of them, and their combined noise would outweigh the signal from a single insult.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from demandlake.llm.arrays import byte_lengths, slices_by_size
from demandlake.llm.char_grams import N_SLOTS, count_slots_by_class, gram_slots
from demandlake.llm.columns import CHUNK_BYTES, document_key, utf8_bytes
from demandlake.llm.fitting import sample_groups, sigmoid
from demandlake.models.training import repartition_deterministically
from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize

MAX_EXAMPLES = 50_000
MAX_FEATURES = 1 << 16

# Each task shuffles a model-sized gradient in every training iteration, so amortize that cost over many examples.
EXAMPLES_PER_TASK = 25_000

# Minimum G statistic for selecting a feature; an n-gram independent of the labels reaches it with probability 1e-4.
MIN_FEATURE_SCORE = 15.1

# Pseudocount added to each n-gram's document frequency, split between the classes in proportion to their total counts.
SMOOTHING = 2

REG_PARAM = 1.0
THRESHOLD = 0.5

# Number of texts to vectorize per batch.
_VECTOR_BATCH_ROWS = 256

_BITMAP_SCHEMA = "text_hash long, label int, held binary"
_EXAMPLE_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())


def _build_slot_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(N_SLOTS, bool)
    mask[slots] = True
    return mask


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over sorted hash ``slots``: log odds are ``intercept`` plus the ``weights`` of a text's slots."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slot_mask = _build_slot_mask(self.slots)
        for texts in batches:
            sums = [
                self.weights[
                    self.slots.searchsorted(gram_slots(text.as_py(), slot_mask))
                ].sum()
                for text in texts
            ]
            yield pa.array(sigmoid(np.array(sums) + self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table of ``slot`` and ``weight``, with the intercept in slot -1."""
        table = pa.table(
            {
                "slot": np.append(-1, self.slots),
                "weight": np.append(self.intercept, self.weights),
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        slots, weights = (
            column.to_numpy()
            for column in spark.read.parquet(path).toArrow().sort_by("slot").columns
        )
        return cls(slots[1:].astype(np.uint32), weights[1:], float(weights[0]))


def compute_log_count_ratios(
    counts: np.ndarray,
    min_evidence: float = MIN_FEATURE_SCORE,
    max_features: int = MAX_FEATURES,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top slots by G statistic and return them in slot order with their toxic/non-toxic log-count ratios.

    ``counts`` is the output of ``count_slots_by_class``.
    """
    class_totals = counts.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.empty(0, np.uint32), np.empty(0)
    class_fractions = class_totals / class_totals.sum()

    def compute_g_statistic(observed: np.ndarray) -> np.ndarray:
        expected = np.maximum(observed.sum(axis=0), 1) * class_fractions
        return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)

    g_scores = np.concatenate(
        [compute_g_statistic(block) for block in np.array_split(counts, 64, axis=1)]
    )
    significant_slots = np.flatnonzero(g_scores >= min_evidence)
    slots = np.sort(
        significant_slots[
            np.argsort(-g_scores[significant_slots], kind="stable")[:max_features]
        ]
    )
    non_toxic_freq, toxic_freq = (
        counts[:, slots] + SMOOTHING * class_fractions
    ) / class_totals
    return slots.astype(np.uint32), np.log(toxic_freq / non_toxic_freq)


def _deduplicate_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``key`` and majority-vote ``label`` per distinct labelled text, so duplicated pages count once."""
    votes = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("vote"))
    )
    return (
        docs.select(document_key().alias("key"))
        .select("key.*")
        .distinct()
        .join(votes, "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("vote").alias("vote"))
        .where("vote != 0.5")
        .selectExpr("struct(doc_id, text_hash) AS key", "int(vote > 0.5) AS label")
    )


def _join_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("text"))
    return join_lookup(texts, labelled, ["key"]).select(
        "key.text_hash", "label", "text"
    )


def _encode_slot_bitmaps(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace each text with a compressed bitmap of the ``slots`` it contains, far smaller than its feature vector."""
    slot_mask = _build_slot_mask(slots)
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_bitmap(text: bytes) -> bytes:
        is_present = np.zeros(len(slots), bool)
        is_present[slots.searchsorted(gram_slots(text, slot_mask))] = True
        return compress(np.packbits(is_present).tobytes())

    for batch in batches:
        for row_slice in slices_by_size(byte_lengths(batch["text"]), CHUNK_BYTES):
            bitmaps = pa.array(
                map(encode_bitmap, batch["text"][row_slice].to_pylist()), pa.binary()
            )
            yield batch[row_slice].drop_columns("text").append_column("held", bitmaps)


def _build_scaled_features(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def to_sparse_vector(bitmap: bytes) -> dict:
        indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(zstandard.decompress(bitmap), np.uint8)).view(
                bool
            )
        )
        return {
            "type": 0,
            "size": len(ratios),
            "indices": indices.astype(np.int32),
            "values": ratios[indices],
        }

    vector_type = to_arrow_type(VectorUDT())
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_ROWS):
            rows = batch[start : start + _VECTOR_BATCH_ROWS]
            features = pa.array(
                list(map(to_sparse_vector, rows["held"].to_pylist())), vector_type
            )
            yield pa.record_batch({"label": rows["label"], "features": features})


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    min_evidence: float = MIN_FEATURE_SCORE,
    penalty: float = REG_PARAM,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Log-count ratios are computed from all labelled texts, and up to ``max_features`` are selected. The regression is
    fitted on a hash-based sample of at most ``max_examples`` texts. Null ids and other label values are ignored. Each
    text is labelled by majority vote, and ties are dropped. Duplicate rows each count towards the ratios. If no n-gram
    is significant (e.g. a single class or no labels), the model predicts the smoothed fraction of toxic texts, which
    is 0.25 when there are no labels.
    """
    labelled = materialize(_deduplicate_labelled_texts(docs, labels))
    n_texts, n_toxic = labelled.selectExpr("count(*)", "count_if(label = 1)").first()
    slots, ratios = compute_log_count_ratios(
        count_slots_by_class(_join_texts(docs, labelled)), min_evidence, max_features
    )
    if not len(slots):
        return ToxicityModel(
            slots, ratios, math.log((n_toxic + 0.5) / (n_texts - n_toxic + 1.5))
        )

    sample = materialize(
        sample_groups(
            labelled, F.lit("all"), {"all": max_examples}, F.col("key.text_hash")
        )
    )
    encoded = _join_texts(docs, sample).mapInArrow(
        partial(_encode_slot_bitmaps, slots=slots), _BITMAP_SCHEMA
    )
    n_examples = min(n_texts, max_examples)
    deduplicated = repartition_deterministically(
        encoded, ["text_hash"], n_examples
    ).dropDuplicates(["text_hash"])
    # Materialize the examples first because MLlib plans its input several times.
    examples = materialize(
        deduplicated.mapInArrow(
            partial(_build_scaled_features, ratios=ratios), _EXAMPLE_SCHEMA
        ),
        "zstd",
    )
    examples = examples.coalesce(max(2, math.ceil(n_examples / EXAMPLES_PER_TASK)))
    # Standardization would undo the log-count ratio scaling.
    lr_model = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, tol=1e-4
    ).fit(examples)
    return ToxicityModel(
        slots, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0) to ``docs``.

    The score depends only on the text, which is never truncated; null or empty text gets the intercept-only score.
    Duplicate rows are preserved, existing columns with these names are overwritten, and empty input produces empty
    output. No shuffle is required.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    # Mark the UDF nondeterministic so a downstream filter on the score doesn't make Spark evaluate it twice.
    scored = docs.withColumn(
        "score", F.arrow_udf(score_batches, "double").asNondeterministic()(utf8_bytes())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
