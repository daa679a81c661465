"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "sé", "ti", "vo", "zu", "str", "ón"]
STOP_WORDS = ["the", "of", "and", "a", "in", "to"]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key doc spans outcome fields salt salts fingerprint component_id root node first counts start size anchor "
    "bytes n_bytes kept_bytes removed_spans kept n_words quality label content metadata quality_score licenses "
    "findings host path rule verdict length offset ids shard sequence_id matches contaminated distance step json "
    "problems call_id level digest position status score predicted weight rank row term count item value part"
).split()


def prose(seed, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(6, 14))
        words = [
            (
                rng.choice(STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(sentence_length)
        ]
        parts += [" ".join(words).capitalize() + ".", rng.choice("  \n")]
        n_words -= sentence_length
    return "".join(parts[:-1])


def make_junk_text(seed: int, n_words: int = 120) -> str:
    """Generate a navigation menu, symbol spam or all-caps text, depending on ``seed % 3``."""
    words = prose(seed, n_words).replace(".", "").split(" ")
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples; plain texts use their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df):
    """Add a wrongly typed column for each missing name in ``CONFLICTING_COLUMNS``, plus one that needs quoting."""
    names = [name.upper() for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: F.lit("mine") for name in [*names, "odd.name"]})


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=repr
    )
