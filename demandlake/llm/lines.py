"""Vectorized per-line word, character class and repetition counts for a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandlake.llm.arrays import factorize, flatten_bytes, split_words

# Character classes, defined by byte. Whitespace and UTF-8 continuation bytes are excluded from the counts.
_CHAR_CLASSES = {
    "symbols": b"#*$%&|<>",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:?",
    "shouts": b"!",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

# The (numerator, denominator) counts of each ratio computed by ``style``, in column order.
STYLE_RATIOS = (
    ("symbols", "words"),
    ("shouts", "words"),
    ("stops", "words"),
    ("capitals", "chars"),
    ("digits", "chars"),
    ("words", "chars"),
    ("repeat_words", "words"),
    ("stutters", "words"),
)

# Sentence-ending punctuation or a colon at the end of a line, optionally followed by closing quotes or brackets.
_SENTENCE_END_PATTERN = "(?:[.!?:]|…|。|！|？)(?:[\"')\\]]|’|”|»)*\\s*$"


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a code after its first. Codes must be numbered in order of first appearance."""
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


def _in_repeated_trigram(
    text_indices: np.ndarray, word_codes: np.ndarray
) -> np.ndarray:
    """Flag the words covered by a trigram that occurs more than once in the same text."""
    covered = np.zeros(len(word_codes), bool)
    n_codes = len(word_codes)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_codes = text_indices[starts]
    for offset in range(3):
        trigram_codes = factorize(trigram_codes * n_codes + word_codes[starts + offset])
    starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered


class Lines:
    """The non-blank lines of a batch of texts, in order. Lines are split on line feeds, words on ASCII whitespace.

    ``text`` and ``number`` are each line's text index and line number, and ``bounds`` delimits each text's lines.
    ``counts`` holds, per line: ``words``, their code points (``chars``), a count for each character class,
    ``repeat_words`` (words in a trigram that recurs in the text), ``stutters`` (words equal to the previous word) and
    ``duplicates`` (1 if the line equals an earlier line of the text).
    """

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, b"\n")
        lines = lines_by_text.flatten()
        text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
        line_indices, self.word_code, self.vocabulary = split_words(lines)
        self.word_text = text_indices[line_indices]

        data, offsets = flatten_bytes(lines)
        n_classes = len(_CHAR_CLASSES) + 1
        bin_indices = np.repeat(np.arange(len(lines)) * n_classes, np.diff(offsets))
        bin_indices += np.frombuffer(
            data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        )
        counts = dict(
            zip(
                _CHAR_CLASSES,
                np.bincount(bin_indices, minlength=len(lines) * n_classes)
                .reshape(-1, n_classes)
                .T,
            )
        )
        repeats_previous = (self.word_code[1:] == self.word_code[:-1]) & (
            line_indices[1:] == line_indices[:-1]
        )
        in_repeated_trigram = _in_repeated_trigram(self.word_text, self.word_code)
        counts |= {
            "chars": np.diff(offsets) - counts.pop("uncounted"),
            "words": np.bincount(line_indices, minlength=len(lines)),
            "repeat_words": np.bincount(
                line_indices[in_repeated_trigram], minlength=len(lines)
            ),
            "stutters": np.bincount(
                line_indices[1:][repeats_previous], minlength=len(lines)
            ),
            "duplicates": _is_duplicate(
                factorize(text_indices * len(lines) + factorize(lines))
            ).astype(np.int64),
        }

        nonblank_indices = np.flatnonzero(counts["words"])
        self.text = text_indices[nonblank_indices]
        self.number = nonblank_indices - lines_by_text.offsets.to_numpy()[self.text]
        self.bounds = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self._lines = lines
        self._worded = nonblank_indices
        self.counts = {
            name: values[nonblank_indices] for name, values in counts.items()
        }

    def end_sentences(self) -> np.ndarray:
        """Flag the lines that end with sentence-ending punctuation."""
        return pc.match_substring_regex(self._lines, _SENTENCE_END_PATTERN).to_numpy(
            zero_copy_only=False
        )[self._worded]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )


def style(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute one column per ratio in ``STYLE_RATIOS``, clipped to [0, 1], from per-line or per-text counts."""
    return np.column_stack(
        [
            np.minimum(counts[numerator] / np.maximum(counts[denominator], 1), 1)
            for numerator, denominator in STYLE_RATIOS
        ]
    )
