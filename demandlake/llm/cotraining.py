"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

Two logistic classifiers are trained on different views of a document. The content view uses word, style and
repetition features. The metadata view uses features typical of a crawl index: fields such as source and language,
raw and compressed size, and line layout. In each round both views score every unlabelled document, and a sample of
each view's confident predictions become pseudo-labels for the other. Each view is calibrated on held-out labels,
and the final score multiplies their odds, assuming conditional independence. A round that worsens the held-out loss
is rolled back, so that a confident but incorrect view can't degrade the other.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.arrays import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    slices_by_size,
)
from demandlake.llm.columns import (
    CHUNK_BYTES,
    document_key,
    map_text_chunks,
    utf8_bytes,
)
from demandlake.llm.fitting import (
    SparseRows,
    fit_logistic,
    fit_sparse_logistic,
    sample_labelled_documents,
    sample_groups,
    sigmoid,
)
from demandlake.llm.lines import STYLE_RATIOS, Lines, style
from demandlake.scratch import materialize

VIEWS = ("content", "metadata")

_FEATURE_DTYPE = np.dtype("<f2")
_WORD_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "<f4")])
_N_PAGE_FEATURES = 6
_TEXT_FEATURES_TYPE = pa.struct(
    {"style": pa.binary(), "words": pa.binary(), "page": pa.binary()}
)


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    Each view is fitted on at most ``max_labelled + rounds * per_round`` rows, regardless of corpus size. Words are
    hashed into ``word_slots`` buckets. A round is rolled back if its mean held-out log loss exceeds the best so far
    by more than ``loss_tolerance``.
    """

    metadata_columns: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 4000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.95
    pseudo_label_weight: float = 0.5
    word_slots: int = 1 << 18
    field_slots: int = 128
    penalty: float = 0.3
    threshold: float = 0.5
    loss_tolerance: float = 0.002


@dataclass(frozen=True)
class PseudoLabelExchange:
    """Counts of the pseudo-labels one view produced for the other in a round, and whether the round was ``kept``."""

    round: int
    teacher: str
    n_good: int
    n_bad: int
    kept: bool


@dataclass(frozen=True)
class QualityModel:
    """Calibrated log-odds coefficients for each view (intercept last), and the prior log-odds of the labels."""

    coefficients: dict[str, np.ndarray]
    prior_log_odds: float
    settings: CoTrainingSettings
    exchanges: list[PseudoLabelExchange] = field(default_factory=list)


def _extract_text_features(texts: pa.Array, word_slots: int) -> pa.Array:
    lines = Lines(texts)
    totals = {name: lines.per_text(counts) for name, counts in lines.counts.items()}
    slot = (
        np.fromiter(map(zlib.crc32, lines.vocabulary.to_pylist()), np.int64)
        % word_slots
    )
    keys, counts = np.unique(
        lines.word_text.astype(np.int64) * word_slots + slot[lines.word_code],
        return_counts=True,
    )
    entries = np.empty(len(keys), _WORD_COUNT_DTYPE)
    entries["slot"], entries["count"] = keys % word_slots, counts
    words = binary_array(
        entries.view(np.uint8),
        np.bincount(keys // word_slots, minlength=len(texts)) * entries.itemsize,
    )

    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_size = np.array([len(compress(text)) for text in texts.to_pylist()])
    size = byte_lengths(texts) + 1
    longest_line = np.zeros(len(texts))
    np.maximum.at(longest_line, lines.text, lines.counts["chars"])
    log_sizes = (
        np.log([size, compressed_size, np.diff(lines.bounds) + 1, longest_line + 1]).T
        / 2
    )
    page = np.column_stack(
        [log_sizes, np.minimum(compressed_size / size, 1), longest_line / size]
    )

    def pack(matrix: np.ndarray) -> pa.Array:
        matrix = np.ascontiguousarray(matrix, _FEATURE_DTYPE)
        return binary_array(
            matrix.ravel().view(np.uint8), np.full(len(matrix), matrix[0].nbytes)
        )

    return pa.StructArray.from_arrays(
        [pack(style(totals)), words, pack(page)], fields=list(_TEXT_FEATURES_TYPE)
    )


def build_document_views(
    docs: DataFrame, settings: CoTrainingSettings = CoTrainingSettings()
) -> DataFrame:
    """Materialize each row's ``key`` (see ``document_key``) and packed ``views`` features in a single pass.

    Null text is treated as empty, and a null metadata field as its own category. Texts are never truncated.
    Columns other than ``doc_id``, ``text`` and the ``metadata_columns`` are ignored.
    """
    slots = [
        F.pmod(
            F.xxhash64(F.lit(name), F.col(name).cast("string")),
            F.lit(settings.field_slots),
        )
        for name in settings.metadata_columns
    ]
    text_features = map_text_chunks(
        partial(_extract_text_features, word_slots=settings.word_slots),
        _TEXT_FEATURES_TYPE,
        utf8_bytes(),
    )
    views = text_features.withField("fields", F.array(*slots).cast("array<int>"))
    return materialize(docs.select(document_key().alias("key"), views.alias("views")))


def _build_feature_matrix(
    views: pa.StructArray, view: str, settings: CoTrainingSettings
) -> SparseRows:
    """Build one view's feature matrix. Word counts are L2-normalized so text length doesn't inflate confidence."""
    style_features, words, page, fields = views.flatten()

    def unpack(rows: pa.Array, width: int) -> np.ndarray:
        return (
            flatten_bytes(rows)[0]
            .view(_FEATURE_DTYPE)
            .reshape(-1, width)
            .astype(np.float64)
        )

    if view == "metadata":
        row = fields.value_parent_indices().to_numpy()
        slot = fields.flatten().to_numpy()
        return SparseRows(
            unpack(page, _N_PAGE_FEATURES),
            row,
            slot,
            np.ones(len(row)),
            settings.field_slots,
        )
    entries = flatten_bytes(words)[0].view(_WORD_COUNT_DTYPE)
    row = np.arange(len(views)).repeat(byte_lengths(words) // entries.itemsize)
    counts = entries["count"].astype(np.float64)
    value = counts / np.sqrt(np.bincount(row, counts**2))[row]
    return SparseRows(
        unpack(style_features, len(STYLE_RATIOS)),
        row,
        entries["slot"],
        value,
        settings.word_slots,
    )


def _predict_log_odds(views: pa.StructArray, model: QualityModel) -> np.ndarray:
    """Return one row of log-odds per view, followed by a row of combined log-odds."""
    log_odds = [
        _build_feature_matrix(views, view, model.settings) @ coef[:-1] + coef[-1]
        for view, coef in model.coefficients.items()
    ]
    return np.array([*log_odds, sum(log_odds) - model.prior_log_odds])


def _predict_probabilities(model: QualityModel) -> Column:
    """Return a struct of the per-view and ``combined`` probabilities that a document is good."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for views in batches:
            for chunk in slices_by_size(
                byte_lengths(views.field("words")), CHUNK_BYTES
            ):
                probabilities = sigmoid(_predict_log_odds(views[chunk], model))
                # Round for determinism: the last digits depend on how the matrix product was blocked.
                yield pa.StructArray.from_arrays(
                    list(probabilities.round(6)), [*VIEWS, "combined"]
                )

    return F.arrow_udf(score, "content double, metadata double, combined double")(
        "views"
    )


def _fit_views(
    training: pa.Table,
    held_out: pa.Table,
    pseudo_batches: list[pa.Table],
    settings: CoTrainingSettings,
) -> QualityModel:
    """Fit each view on the training set and the other view's pseudo-labels, then calibrate on the held-out set."""

    def get_features_and_labels(
        table: pa.Table, view: str
    ) -> tuple[SparseRows, np.ndarray]:
        return _build_feature_matrix(
            table["views"].combine_chunks(), view, settings
        ), table["good"].to_numpy().astype(np.float64)

    def fit_view(view: str) -> np.ndarray:
        other_view_batches = [
            batch.filter(batch["teacher"].to_numpy() != view)
            for batch in pseudo_batches
        ]
        table = pa.concat_tables(
            [training, *other_view_batches], promote_options="default"
        )
        weights = np.where(
            np.arange(len(table)) < len(training), 1.0, settings.pseudo_label_weight
        )
        coef = fit_sparse_logistic(
            *get_features_and_labels(table, view), weights, settings.penalty
        )

        features, labels = get_features_and_labels(held_out, view)
        if not 0 < labels.sum() < len(labels):
            return coef
        # Platt scaling smooths the targets away from 0 and 1, so perfect separation can't give infinite log-odds.
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
        )
        slope, intercept = fit_logistic(
            (features @ coef[:-1] + coef[-1])[:, None],
            targets,
            np.ones(len(labels)),
            1e-3,
        )
        return np.append(slope * coef[:-1], slope * coef[-1] + intercept)

    labels = np.append(training["good"].to_numpy(), held_out["good"].to_numpy())
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return QualityModel({view: fit_view(view) for view in VIEWS}, prior, settings)


def _log_loss(labelled: pa.Table, model: QualityModel) -> float:
    """Return the mean log loss of the combined score, or 0 if there are no labelled rows."""
    log_odds = _predict_log_odds(labelled["views"].combine_chunks(), model)[-1]
    return np.logaddexp(
        0, np.where(labelled["good"].to_numpy(), -log_odds, log_odds)
    ).sum() / max(len(log_odds), 1)


def _summarize_exchanges(
    round_number: int, pseudo_batch: pa.Table, accepted: bool
) -> Iterator[PseudoLabelExchange]:
    for view in VIEWS:
        labels = pseudo_batch["good"].to_numpy()[
            pseudo_batch["teacher"].to_numpy() == view
        ]
        yield PseudoLabelExchange(
            round_number,
            view,
            int(labels.sum()),
            len(labels) - int(labels.sum()),
            accepted,
        )


def _sample_pseudo_labels(unlabelled: DataFrame, model: QualityModel) -> DataFrame:
    """Sample each view's high-confidence predictions, returning ``key``, ``teacher`` and ``good``.

    The sample is stratified by the class prior so that pseudo-labels don't shift the base rate.
    """
    settings = model.settings
    positive_rate = sigmoid(model.prior_log_odds)
    predictions = [
        F.struct(F.lit(view).alias("teacher"), F.col("chances")[view].alias("chance"))
        for view in VIEWS
    ]
    confident_predictions = materialize(
        unlabelled.select("key", _predict_probabilities(model).alias("chances"))
        .select("key", F.inline_outer(F.array(*predictions)))
        .where(F.greatest("chance", 1 - F.col("chance")) >= settings.confidence)
        .select("key", "teacher", (F.col("chance") > 0.5).alias("good"))
        .distinct()
    )
    n_good = round(settings.per_round * positive_rate)
    class_limits = {"true": n_good, "false": settings.per_round - n_good}
    limits = {
        f"{view} {label}": limit
        for view in VIEWS
        for label, limit in class_limits.items()
    }
    return materialize(
        sample_groups(
            confident_predictions,
            F.concat_ws(" ", "teacher", "good"),
            limits,
            F.struct("key", "teacher"),
        )
    )


def cotrain(
    views: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a quality model on ``views`` and ``labels`` (see ``sample_labelled_documents``).

    ``views`` must come from ``build_document_views`` with the same settings. Training stops early when neither view
    has any confident predictions left. With no labels the model scores every document 0.5, and with labels from a
    single class it favours that class for every document.
    """

    def collect_examples(sample: DataFrame) -> pa.Table:
        examples = views.join(F.broadcast(sample), "key").dropDuplicates(sample.columns)
        return (
            examples.withColumn("order", F.xxhash64(*sample.columns))
            .toArrow()
            .sort_by("order")
        )

    used_docs = sample_labelled_documents(views, labels, settings.max_labelled)
    labelled = collect_examples(used_docs)
    pseudo_batches = []
    exchanges = []
    is_held_out = np.arange(len(labelled)) % 4 == 3
    training = labelled.filter(~is_held_out)
    held_out = labelled.filter(is_held_out)
    model = _fit_views(training, held_out, pseudo_batches, settings)
    best_loss = _log_loss(held_out, model)
    for round_number in range(1, settings.rounds + 1):
        pseudo_labels = _sample_pseudo_labels(
            views.join(F.broadcast(used_docs), "key", "left_anti"), model
        )
        if len(pseudo_batch := collect_examples(pseudo_labels)) == 0:
            break
        used_docs = used_docs.select("key").union(pseudo_labels.select("key"))
        candidate_model = _fit_views(
            training, held_out, [*pseudo_batches, pseudo_batch], settings
        )
        loss = _log_loss(held_out, candidate_model)
        if accepted := bool(loss <= best_loss + settings.loss_tolerance):
            model = candidate_model
            pseudo_batches = [*pseudo_batches, pseudo_batch]
            best_loss = min(loss, best_loss)
        exchanges += _summarize_exchanges(round_number, pseudo_batch, accepted)
    return replace(model, exchanges=exchanges)


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, per-view scores, ``quality_score`` and ``kept`` for each row of ``build_document_views``.

    Scores are probabilities that a document is good, and the threshold is inclusive. Rows with null or duplicate
    ids are scored independently. Empty input returns an empty result.
    """
    return views.select(
        "key.doc_id", _predict_probabilities(model).alias("chances")
    ).select(
        "doc_id",
        *(F.col("chances")[view].alias(f"{view}_score") for view in VIEWS),
        F.col("chances.combined").alias("quality_score"),
        (F.col("chances.combined") >= model.settings.threshold).alias("kept"),
    )
