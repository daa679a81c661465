"""Myers' bit-parallel edit distance (1999) between a pattern and the best-matching substring of a text."""

from collections.abc import Iterable, Iterator

import numpy as np

# Maximum pattern length for ``ShortPatternMatcher``, which uses one bit of a machine word per pattern byte.
SHORT_PATTERN_BYTES = 32


def _iter_edit_distances(match_masks: Iterable, length, pattern_mask) -> Iterator:
    """For each text position, yield the minimum edit distance of a match that ends there.

    ``match_masks`` has, per position, a bitmask of the pattern bytes equal to the text byte; ``pattern_mask`` has
    every pattern bit set. Works on both arbitrary-width Python integers and numpy arrays with one pattern per element.
    """
    vertical_pos = pattern_mask
    vertical_neg = pattern_mask ^ pattern_mask
    distance = length
    last_bit = length - 1
    for match_mask in match_masks:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos >> last_bit & 1)
            - (horizontal_neg >> last_bit & 1)
        )
        horizontal_pos = horizontal_pos << 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & pattern_mask
        vertical_neg = horizontal_pos & diagonal_zero & pattern_mask
        yield distance


def min_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between a non-empty pattern and any substring of the text."""
    masks = [0] * 256
    for pos, byte in enumerate(pattern):
        masks[byte] |= 1 << pos
    return min(
        _iter_edit_distances(
            map(masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
        ),
        default=len(pattern),
    )


class ShortPatternMatcher:
    """Matches many short patterns, each against its own text window, in one vectorized pass."""

    def __init__(self, patterns: list[bytes]):
        self.lengths = np.array([len(pattern) for pattern in patterns], np.uint32)
        padded = np.array(patterns, f"S{SHORT_PATTERN_BYTES}").view(np.uint8)

        def build_masks(nibbles: np.ndarray) -> np.ndarray:
            masks_by_value = [
                np.packbits(nibbles == value, bitorder="little").view("<u4")
                for value in range(16)
            ]
            return np.stack(masks_by_value, axis=1).ravel()

        # A byte's mask is the AND of its high and low nibble masks, which take an eighth of a full table's memory.
        self._high = build_masks(padded >> 4)
        self._low = build_masks(padded & 15)

    def best_distances(
        self,
        pattern_indices: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Return the ``min_edit_distance`` of each selected pattern to the ``width`` bytes at its start offset.

        Out-of-range positions are clipped to the first or last byte of ``data``.
        """
        mask_offsets = pattern_indices * 16
        min_distances = self.lengths[pattern_indices]
        columns = (data.take(starts + offset, mode="clip") for offset in range(width))
        match_masks = (
            self._high[mask_offsets + (column >> 4)]
            & self._low[mask_offsets + (column & 15)]
            for column in columns
        )
        for distances in _iter_edit_distances(
            match_masks, min_distances, ~np.uint32(0)
        ):
            min_distances = np.minimum(min_distances, distances)
        return min_distances
