"""Stateless random number generation: samples depend only on a key, so they are vectorized and order-independent."""

import numpy as np

from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def derive_subkeys(keys: np.ndarray, counter: int | np.ndarray) -> np.ndarray:
    """Return the ``counter``-th SplitMix64 output seeded by each key. Outputs can themselves be used as keys."""
    bits = keys + (np.atleast_1d(counter) + 1).astype(np.uint64) * _STEP
    bits = (bits ^ bits >> 30) * _FIRST
    bits = (bits ^ bits >> 27) * _SECOND
    return bits ^ bits >> 31


def uniform(keys: np.ndarray, counter: int | np.ndarray) -> np.ndarray:
    """Return uniform samples from the open interval (0, 1)."""
    return ((derive_subkeys(keys, counter) >> 12) + 0.5) * 2.0**-52


def sample_gamma(keys: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Sample Gamma(alpha, 1) once per key by rejection sampling (Marsaglia and Tsang, 2000); 0 where alpha is 0."""
    output_shape, keys, alpha = (
        keys.shape,
        keys.ravel(),
        np.broadcast_to(alpha, keys.shape).ravel(),
    )
    needs_boost = alpha < 1

    def rejection_sample(attempt: int, keys: np.ndarray, d: np.ndarray) -> np.ndarray:
        angle = (2 * np.pi * uniform(keys, 3 * attempt + 1)).astype(np.float32)
        normal = np.sqrt(-2 * np.log(uniform(keys, 3 * attempt + 2))) * np.cos(angle)
        root = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100)
        cube = root * root * root
        bound = normal * normal / 2 + d * (1 - cube + np.log(cube))
        samples = d * cube
        rejected = np.flatnonzero(np.log(uniform(keys, 3 * attempt + 3)) >= bound)
        if len(rejected):
            samples[rejected] = rejection_sample(
                attempt + 1, keys[rejected], d[rejected]
            )
        return samples

    samples = rejection_sample(0, keys, alpha + needs_boost - 1 / 3)
    samples[needs_boost] *= uniform(keys[needs_boost], 0) ** (
        1 / np.maximum(alpha[needs_boost], 1e-300)
    )
    return samples.reshape(output_shape)
