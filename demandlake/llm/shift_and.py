"""Multi-pattern glob matching with an arbitrary-width Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern has one state bit for its start and one for each byte it must consume, and the bits of all patterns are
packed into 64-bit words. Reading a byte shifts the whole state by one and keeps the bits that accept the byte; a
star is a self-loop on the preceding bit. There is no backtracking, so run time does not depend on pattern structure.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from demandlake.llm.arrays import flatten_bytes

# The two transition masks take 64 bytes per state and are serialized with every task; this caps them at 64 MB.
MAX_STATES = 1 << 20

_STATE_WORDS_PER_BATCH = 1 << 15
_GLOB_TOKEN_PATTERN = re.compile(rb"\\(.)|(\*+|\?)|(.)", re.DOTALL)
_ALL_BYTES = np.arange(256)
_NON_SLASH_BYTES = np.delete(_ALL_BYTES, ord("/"))
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_LEADING_BYTES = np.setdiff1d(_NON_SLASH_BYTES, _CONTINUATION_BYTES)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``literal``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Matches entire texts against glob patterns. ``?`` matches one character and ``*`` zero or more, both excluding
    slashes; ``**`` matches anything; a backslash escapes the next character."""

    def __init__(self, patterns: Sequence[str]):
        tokenized = [
            _GLOB_TOKEN_PATTERN.findall(pattern.encode()) for pattern in patterns
        ]
        n_states = sum(
            1 + sum(b"*" not in wildcard for _, wildcard, _ in tokens)
            for tokens in tokenized
        )
        if n_states > MAX_STATES:
            raise ValueError(
                f"the patterns need {n_states} states; at most {MAX_STATES} fit in one automaton"
            )
        n_words = n_states // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, n_words), "<u8")
        self._initial, self._final = np.zeros((2, n_words), "<u8")
        self._final_states, state = [], 0

        def set_state_bit(mask: np.ndarray, *rows) -> None:
            mask[(*rows, state // 64)] |= np.uint64(1 << state % 64)

        for tokens in tokenized:
            set_state_bit(self._initial)
            for escaped, wildcard, literal in tokens:
                if b"*" in wildcard:
                    set_state_bit(
                        self._stay, _NON_SLASH_BYTES if wildcard == b"*" else _ALL_BYTES
                    )
                    continue
                state += 1
                set_state_bit(
                    self._advance,
                    _LEADING_BYTES if wildcard else ord(escaped or literal),
                )
                if wildcard:
                    set_state_bit(self._stay, _CONTINUATION_BYTES)
            set_state_bit(self._final)
            self._final_states.append(state)
            state += 1

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the state after each text. Texts must be sorted longest first, so the active ones form a prefix."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[byte]
            state |= shifted & self._advance[byte]
        return states

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first pattern that fully matches each non-null text, or null if none does."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        match_indices = np.empty(len(texts), np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = _STATE_WORDS_PER_BATCH // len(self._final) + 1
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._final
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            match_indices[rows] = np.where(
                bits.any(axis=1),
                np.searchsorted(self._final_states, bits.argmax(axis=1)),
                -1,
            )
        return pa.array(match_indices, mask=match_indices < 0)
