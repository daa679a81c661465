"""Detect license notices by conditional compression and verify them with a word-level alignment.

A block of text that contains a template compresses much better when zstandard is given that template as a raw
dictionary, even if some words differ. Each candidate block is therefore compressed once per template, the templates
are ranked by bytes saved, and only the top few are fully aligned with the block.

Candidate blocks are selected using the pigeonhole principle. A template that allows k changed words is split into
k + 1 segments, so at least one segment is intact in any matching notice. Each segment contributes an anchor bigram
(a cue), and only blocks that contain a cue can contain a notice.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlake.llm.columns import utf8_bytes, with_struct_fields
from demandlake.llm.license_notices import (
    DISTINGUISHING_WORDS,
    NEGATION_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

_WORD_PATTERN = re.compile(r"[vV](?=\d)|\d+(?:\.\d+)+|\w+")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;,]|\n\s*\n")
_BLOCK_CACHE_SIZE = 2048

# Words on either side of a cue in its short block. In a long block, chance matches would mask a one-line notice.
_PROXIMITY_WORDS = 12

# Number of words before a notice to check for a negation.
_NEGATION_WINDOW_WORDS = 3

# These settings disable entropy coding of literals, so any savings come from dictionary matches alone.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 13,
}

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "missing_words": pa.list_(pa.string()),
            "added_words": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class ScanSettings:
    """Scan options. The top ``n_winners`` templates are aligned; ``max_changed_share`` of their words may differ."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    decisive_words: frozenset[str] = DISTINGUISHING_WORDS
    denials: frozenset[str] = NEGATION_WORDS
    n_winners: int = 24
    max_changed_share: float = 0.15


class _NoticeMatch(NamedTuple):
    """A verified template match, with word offsets relative to its block."""

    license: str
    start: int
    end: int
    saved_bytes: int
    missing_words: list[str]
    added_words: list[str]

    def agreement(self) -> int:
        return (
            self.end - self.start - 2 * len(self.added_words) - len(self.missing_words)
        )


def _normalize_word(word: str) -> str:
    """Normalize case and spelling so that, for example, "licence v3.0" matches "License, version 3"."""
    word = word.lower().replace("licence", "license").removesuffix(".0")
    return "version" if word == "v" else word


def _spelling_variants_pattern(word: str) -> str:
    """Return a regex for the spellings that ``_normalize_word`` maps to ``word``."""
    if word == "version":
        return "v(?:ersion)?"
    return (
        re.escape(word).replace("license", "licen[cs]e")
        + r"(?:\.0)?" * word[0].isdigit()
    )


def _cues(template_words: Sequence[str], max_changes: int) -> set[tuple[str, ...]]:
    """Return the longest bigram (or the only word) from each of ``max_changes + 1`` template segments."""
    bounds = [
        len(template_words) * i // (max_changes + 1) for i in range(max_changes + 2)
    ]
    segments = [
        tuple(template_words[start:end])
        for start, end in pairwise(bounds)
        if start < end
    ]
    return {
        max(pairwise(segment), key=lambda bigram: len("".join(bigram)), default=segment)
        for segment in segments
    }


def _pad_for_zstd(words: Sequence[str]) -> bytes:
    """Encode and pad the words, since zstandard skips matching in the last few bytes of an input or dictionary."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))


def _build_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _pad_for_zstd(template_words), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class LicenseScanner:
    """Scans texts for license notices using one compressor per template. Created once per task."""

    def __init__(self, settings: ScanSettings = ScanSettings()):
        self._settings = settings
        self._wordings = [
            [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]
            for _, text in settings.templates
        ]
        self._unprimed, self._primed = _build_compressor([]), [
            _build_compressor(words) for words in self._wordings
        ]
        self._full_savings = [
            max(1, *self._savings(words, [self._primed[i]]))
            for i, words in enumerate(self._wordings)
        ]
        self._cues = set().union(
            *(
                _cues(words, int(settings.max_changed_share * len(words)))
                for words in self._wordings
            )
        )
        self._cue_pattern = "|".join(
            r"\W*".join(map(_spelling_variants_pattern, cue))
            for cue in sorted(self._cues)
        )
        self._stride = 2 * max(map(len, self._wordings), default=1)
        self._notices = lru_cache(_BLOCK_CACHE_SIZE)(self._find_notices)

    def _savings(
        self, words: Sequence[str], compressors: Sequence[zstandard.ZstdCompressor]
    ) -> list[int]:
        block = _pad_for_zstd(words)
        baseline_size = len(self._unprimed.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in compressors
        ]

    def ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return ``(saved_bytes, template_index)`` pairs for a block, best first.

        Savings are ranked relative to what the template saves on itself, since a long one saves a little on any text.
        """
        savings = [
            (saved_bytes, index)
            for index, saved_bytes in enumerate(self._savings(words, self._primed))
        ]
        return sorted(
            savings, key=lambda saving: -saving[0] / self._full_savings[saving[1]]
        )

    def _confirm(
        self, words: Sequence[str], saved_bytes: int, template_index: int
    ) -> _NoticeMatch | None:
        """Align a template around its longest exact match in the block; return None if they differ materially."""
        template_words = self._wordings[template_index]
        settings = self._settings
        max_changes = int(settings.max_changed_share * len(template_words))
        if len(set(template_words).difference(words)) > max_changes:
            return None
        template_pos, block_pos, size = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).find_longest_match()
        if size * (max_changes + 1) < len(template_words) - max_changes:
            return None
        offset = max(0, block_pos - template_pos - max_changes)
        window = words[
            offset : block_pos - template_pos + len(template_words) + max_changes
        ]
        matches = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()
        alignment = {
            match.a + i: match.b + i for match in matches for i in range(match.size)
        }
        matched_positions = set(alignment.values())
        missing = [
            word for pos, word in enumerate(template_words) if pos not in alignment
        ]
        added = [
            window[pos]
            for pos in range(min(matched_positions), max(matched_positions))
            if pos not in matched_positions
        ]
        changed = missing + added
        if len(changed) > max_changes or any(
            word in settings.decisive_words or word[0].isdigit() for word in changed
        ):
            return None
        license = settings.templates[template_index].license
        return _NoticeMatch(
            license,
            offset + min(matched_positions),
            offset + max(matched_positions) + 1,
            saved_bytes,
            missing,
            added,
        )

    def _find_notices(self, words: tuple[str, ...]) -> list[_NoticeMatch]:
        """Verify the top-ranked templates, record and mask the best match, and repeat until none match."""
        words, notices = list(words), []
        while True:
            candidates = sorted(
                self.ranking(words)[: self._settings.n_winners],
                key=lambda candidate: candidate[1],
            )
            confirmed = [
                notice
                for candidate in candidates
                if (notice := self._confirm(words, *candidate))
            ]
            if not confirmed:
                return notices
            notices.append(best := max(confirmed, key=_NoticeMatch.agreement))
            words[best.start : best.end] = ["|"] * (best.end - best.start)

    def candidate_blocks(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return the word ranges to search: two overlapping long blocks and one short block around each cue."""
        blocks = set()
        for pos, bigram in enumerate(pairwise([*words, ""])):
            if bigram in self._cues or bigram[:1] in self._cues:
                aligned_start = pos - pos % self._stride
                blocks |= {
                    (start, start + 2 * self._stride)
                    for start in (aligned_start, max(0, aligned_start - self._stride))
                }
                blocks.add((max(0, pos - _PROXIMITY_WORDS), pos + _PROXIMITY_WORDS + 1))
        return sorted(blocks)

    def _is_denied(self, text: str, spans: list[re.Match], start: int) -> bool:
        prefix = text[
            spans[max(0, start - _NEGATION_WINDOW_WORDS)].start() : spans[start].start()
        ]
        return not self._settings.denials.isdisjoint(
            _WORD_PATTERN.findall(_CLAUSE_END_PATTERN.split(prefix)[-1].lower())
        )

    def scan(self, text: str) -> list[_NoticeMatch]:
        """Return the notices in ``text`` in order of appearance, with character offsets."""
        spans = list(_WORD_PATTERN.finditer(text))
        words = tuple(_normalize_word(span[0]) for span in spans)
        covered_positions = set()
        findings = []
        notices = [
            notice._replace(
                start=block_start + notice.start, end=block_start + notice.end
            )
            for block_start, block_end in self.candidate_blocks(words)
            for notice in self._notices(words[block_start:block_end])
        ]
        for notice in sorted(notices, key=_NoticeMatch.agreement, reverse=True):
            if covered_positions.isdisjoint(
                positions := range(notice.start, notice.end)
            ):
                covered_positions.update(positions)
                if not self._is_denied(text, spans, notice.start):
                    findings.append(
                        notice._replace(
                            start=spans[positions[0]].start(),
                            end=spans[positions[-1]].end(),
                        )
                    )
        return sorted(findings, key=lambda notice: notice.start)

    def scan_all(self, texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        has_cue = pc.match_substring_regex(
            texts.view(pa.string()), self._cue_pattern, ignore_case=True
        )
        for row in pc.indices_nonzero(has_cue).to_pylist():
            findings[row] = self.scan(texts[row].as_py().decode(errors="replace"))
        return pa.array(findings, _FINDINGS_TYPE)


def scan_licenses(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Add each text's ``findings`` and sorted, distinct ``licenses``, replacing any existing columns with those names.

    A finding has the ``license``, its ``start`` and ``end`` character offsets, ``saved_bytes``, ``missing_words``
    (template only) and ``added_words`` (text only). Case, punctuation and line breaks are ignored. A notice is
    rejected if it differs in a number or a distinguishing word, or closely follows a negation in the same clause. If
    notices overlap, the one with the higher word agreement is kept, with ties broken by template order. The scan only
    matches wording: it cannot distinguish a notice that applies from one that is quoted.

    Null and empty texts have no findings, and long texts are not truncated. Rows are scanned independently with no
    shuffle, so ids and duplicate rows have no effect. Empty input returns an empty DataFrame.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            LicenseScanner(settings).scan_all,
            (batch.cast(pa.binary()) for batch in batches),
        )

    with_findings = with_struct_fields(
        docs,
        F.struct(
            F.arrow_udf(scan_batches, from_arrow_type(_FINDINGS_TYPE))(
                utf8_bytes()
            ).alias("findings")
        ),
    )
    return with_struct_fields(
        with_findings,
        F.struct(F.sort_array(F.array_distinct("findings.license")).alias("licenses")),
    )
