"""Document quality filtering with a conditional random field (CRF) that labels lines as content or boilerplate.

Labelling a document's lines jointly lets a short line count as content between paragraphs, and as boilerplate in
the middle of a menu. Two heuristic rules take precedence: a minimum word count and a maximum share of repeated words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.arrays import expand_counts
from demandlake.llm.columns import (
    document_key,
    map_text_chunks,
    utf8_bytes,
    with_struct_fields,
)
from demandlake.llm.crf import ChainCrf, fit_crf
from demandlake.llm.fitting import sample_labelled_documents
from demandlake.llm.lines import Lines, style

# Prior weight of each line feature, in the column order of ``_features``. Positive weights favour content.
_PRIOR_WEIGHTS = {
    "symbols": -8.0,
    "shouts": -3.0,
    "stops": 1.0,
    "capitals": -3.0,
    "digits": -3.0,
    "words": 0.0,
    "repeat_words": -2.0,
    "stutters": -6.0,
    "duplicate": -3.0,
    "length": 3.0,
    "ends_sentence": 1.0,
    "among_labels": -3.0,
    "constant": 0.0,
}
PRIOR_CRF = ChainCrf(tuple(_PRIOR_WEIGHTS.values()), ((0.5, -0.5), (-0.5, 0.5)))

_MAX_SEQUENCE_LINES = 32

# A line with at most this many words and no sentence-ending punctuation is treated as a link or button label.
_LABEL_WORDS = 5

# Maximum number of such lines in a synthetic header or footer.
_MENU_LINES = 6

_SEQUENCES_TYPE = pa.list_(pa.list_(pa.float64()))

_VERDICT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "content_share": pa.float64(),
        "boilerplate_lines": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def _features(lines: Lines) -> np.ndarray:
    ends_sentence = lines.end_sentences()
    is_menu_item = (lines.counts["words"] <= _LABEL_WORDS) & ~ends_sentence
    pair_starts = np.flatnonzero(
        is_menu_item[:-1] & is_menu_item[1:] & (lines.text[:-1] == lines.text[1:])
    )
    in_menu = np.zeros(len(is_menu_item))
    in_menu[pair_starts] = in_menu[pair_starts + 1] = 1
    length = 1 - 1 / np.sqrt(lines.counts["words"])
    # Style ratios are more reliable on long lines, so weight them by length; short lines rely on their neighbours.
    style_features = style(lines.counts) * np.log1p(lines.counts["words"])[:, None] / 2
    layout_features = [length, ends_sentence, in_menu, np.ones(len(length))]
    return np.column_stack(
        [style_features, lines.counts["duplicates"], *layout_features]
    )


def _extract_feature_sequences(texts: pa.Array) -> pa.Array:
    """Return each text's line features, split into sequences of at most ``_MAX_SEQUENCE_LINES`` lines."""
    lines = Lines(texts)
    features = _features(lines)
    starts = np.flatnonzero(
        (np.arange(len(features)) - lines.bounds[lines.text]) % _MAX_SEQUENCE_LINES == 0
    )
    sequences = pa.ListArray.from_arrays(
        np.append(starts, len(features)) * features.shape[1], features.ravel()
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, lines.bounds), sequences)


def _generate_menu_features(n_menus: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Generate line features for synthetic headers and footers. The words are random, as only their shape matters."""

    def generate_menu_item() -> str:
        words = (
            "".join(rng.choice(list(ascii_lowercase), rng.integers(3, 10)))
            for _ in range(rng.integers(1, 5))
        )
        return " ".join(words).capitalize()

    menu_items = [generate_menu_item() for _ in range(200)]
    texts = [
        "\n".join(rng.choice(menu_items, rng.integers(_MENU_LINES + 1), replace=False))
        for _ in range(n_menus)
    ]
    lines = Lines(pa.array(texts, pa.binary()))
    return np.split(_features(lines), lines.bounds[1:-1])


def _generate_training_pages(
    sequences: list[tuple[np.ndarray, bool]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Wrap each sequence in a synthetic header and footer, and yield the page's line features and labels.

    A bad sequence that directly follows a good one is appended to the same page to simulate comments or advertising.
    """
    menus = iter(_generate_menu_features(2 * len(sequences), np.random.default_rng(0)))
    duplicate_index = list(_PRIOR_WEIGHTS).index("duplicate")
    bodies = []
    prev_is_good = False
    for features, is_good in sequences:
        if is_good or not prev_is_good:
            bodies.append([])
        bodies[-1].append((features, is_good))
        prev_is_good = is_good
    for body in bodies:
        sections = [(next(menus), False), *body, (next(menus), False)]
        is_content = [
            is_good & (features[:, duplicate_index] == 0)
            for features, is_good in sections
        ]
        yield np.concatenate([features for features, _ in sections]), np.concatenate(
            is_content
        )


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_sequences: int = 2000, penalty: float = 1.0
) -> ChainCrf:
    """Train the line-level CRF from document-level labels (see ``sample_labelled_documents``).

    All lines of a bad document and the duplicate lines of a good one are labelled as boilerplate. Since these labels
    rarely change within a document, the lines are embedded in pages with a synthetic header and footer.

    Training uses at most ``max_sequences`` sequences of up to 32 lines, sampled from at most that many documents, so
    memory use is independent of corpus size and text length. Returns ``PRIOR_CRF`` if there are no labelled lines.
    """
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("text"))
    sampled = texts.join(
        F.broadcast(sample_labelled_documents(texts, labels, max_sequences)), "key"
    ).dropDuplicates(["key"])
    sequences = (
        sampled.select(
            "key",
            "good",
            map_text_chunks(
                _extract_feature_sequences, _SEQUENCES_TYPE, F.col("text")
            ).alias("stretches"),
        )
        .select(
            "key", "good", F.posexplode_outer("stretches").alias("number", "features")
        )
        .where("features IS NOT NULL")
        .orderBy(F.xxhash64("key", "number"))
        .limit(max_sequences)
        .collect()
    )
    if not sequences:
        return PRIOR_CRF
    n_features = len(PRIOR_CRF.weights)
    features, labels = zip(
        *_generate_training_pages(
            [
                (np.reshape(row.features, (-1, n_features)), row.good)
                for row in sequences
            ]
        )
    )
    _, positions = expand_counts(np.array(list(map(len, labels))))
    return fit_crf(
        np.concatenate(features), np.concatenate(labels), positions, PRIOR_CRF, penalty
    )


def _compute_verdicts(
    texts: pa.Array, model: ChainCrf, rules: QualityRules
) -> pa.Array:
    lines = Lines(texts)
    scores = (_features(lines) * model.weights).sum(axis=1).tolist()
    labels = (
        model.decode(scores[start:end])
        for start, end in pairwise(lines.bounds.tolist())
    )
    is_content = np.fromiter(chain.from_iterable(labels), bool)
    boilerplate_indices = np.flatnonzero(~is_content)

    totals = {name: lines.per_text(counts) for name, counts in lines.counts.items()}
    is_repetitive = (
        100 * totals["repeat_words"] > rules.max_repeat_percent * totals["words"]
    )
    base_failed = is_repetitive | (totals["words"] < rules.min_words)
    content_share = lines.per_text(lines.counts["chars"] * is_content) / np.maximum(
        totals["chars"], 1
    )
    columns = [
        *(
            totals[name]
            for name in ("words", "chars", "symbols", "duplicates", "repeat_words")
        ),
        base_failed,
        ~base_failed & (content_share >= rules.min_content_share),
        content_share,
        pa.ListArray.from_arrays(
            np.searchsorted(boilerplate_indices, lines.bounds),
            lines.number[boilerplate_indices],
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_VERDICT_TYPE))


def evaluate_document_quality(
    docs: DataFrame, model: ChainCrf = PRIOR_CRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each text's quality metrics and verdict without a shuffle, replacing any columns with the same names.

    The metrics (see ``Lines``) are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags too few words or too many repeated ones. ``content_share`` is the
    fraction of word characters on content lines, and ``boilerplate_lines`` lists the other lines' zero-based numbers.
    A document is ``kept`` if it passes the base rules and has enough content; values exactly at a threshold pass.

    Null and blank texts have all-zero metrics and aren't kept, and long texts are not truncated. Rows are evaluated
    independently, so ids and duplicate rows have no effect. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs,
        map_text_chunks(
            partial(_compute_verdicts, model=model, rules=rules),
            _VERDICT_TYPE,
            utf8_bytes(),
        ),
    )
