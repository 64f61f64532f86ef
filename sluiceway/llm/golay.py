"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding a word and its 23 neighbours gives one or six codeword indices, and
any word at distance 1 decodes to one of them (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101

# Width of a key's payload. The higher bits tag the key with its fingerprint band and key type.
_KEY_BITS = 56


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


def _errors_by_syndrome() -> np.ndarray:
    patterns = [
        sum(bits)
        for weight in range(4)
        for bits in combinations(_BIT_MASKS.tolist(), weight)
    ]
    errors = np.array(patterns)
    return errors[np.argsort(_syndromes(errors))]


_BIT_MASKS = 1 << np.arange(WORD_BITS)
_ERROR_PATTERNS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each word."""
    return (words ^ _ERROR_PATTERNS[_syndromes(words)]) >> CHECK_BITS


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the sorted codeword indices of each word's 23 neighbours, including duplicates."""
    errors = _ERROR_PATTERNS[_syndromes(words)[:, None] ^ _syndromes(_BIT_MASKS)]
    return np.sort((words[:, None] ^ _BIT_MASKS ^ errors) >> CHECK_BITS, axis=1)


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, ...]:
    """Return ``(fingerprint, key, is_home)`` arrays with several entries per fingerprint.

    Two signed 64-bit fingerprints within Hamming distance ``max_distance`` share a key that is a
    home key for at least one of them. Fingerprints are split into enough bands that, by the
    pigeonhole principle, one band differs in at most one bit. Each band consists of a prefix and a
    23-bit segment. If the differing bit is in the prefix, the segments match and serve as the key.
    Otherwise the prefixes match and are combined with a codeword index: the segment's own index
    gives the home key, and each larger neighbouring index gives a probe key.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    num_bands = max_distance // 2 + 1
    entries = []

    def add_entries(
        values: np.ndarray, tag: int, keys: np.ndarray, is_home: bool
    ) -> None:
        entries.append((values, tag << _KEY_BITS | keys, np.full(len(keys), is_home)))

    def extract_bits(low: int, high: int) -> np.ndarray:
        return fingerprints >> low & (1 << high - low) - 1

    for band, (low, high) in enumerate(
        pairwise(64 * i // num_bands for i in range(num_bands + 1))
    ):
        segment_end = min(low + WORD_BITS, high)
        segments = extract_bits(low, segment_end)
        prefixes = extract_bits(segment_end, high) << WORD_BITS - CHECK_BITS
        home_idx = decode(segments)
        neighbour_idx = nearby_indices(segments)
        rows, columns = np.nonzero(
            (neighbour_idx > home_idx[:, None])
            & (np.diff(neighbour_idx, prepend=-1) > 0)
        )
        add_entries(fingerprints, 2 * band, prefixes | home_idx, True)
        add_entries(
            fingerprints[rows],
            2 * band,
            prefixes[rows] | neighbour_idx[rows, columns],
            False,
        )
        if segment_end < high:
            add_entries(fingerprints, 2 * band + 1, segments, True)
    return tuple(map(np.concatenate, zip(*entries)))
