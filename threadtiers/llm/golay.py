"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
4,096 codewords. Decoding a word and its 23 neighbours gives one or six codeword indices, and two
words that differ in at most two bits share one of them: the index of a word halfway between. See
Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing"
(2000).

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then

- either one segment is equal and another differs in at most two bits; they share a key made of the
  bits of one segment and an index of another;
- or two segments differ in one bit each and the third in at most two; they share a key made of an
  index of each segment. Words one bit apart always share a *primary* index, so it suffices to
  generate the keys in which at least two of the three are primary.

This gives 128 keys on average, and about one in a million pairs of unrelated fingerprints collides.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_WORD_BITS, _INDEX_BITS, _MOST_INDICES = 23, 12, 6
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = _WORD_BITS - _INDEX_BITS
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_KIND_SHIFT = 3 * _INDEX_BITS


def decode(words: np.ndarray) -> np.ndarray:
    """Return the codeword within Hamming distance 3 of each 23-bit word."""
    return words ^ _errors_by_syndrome()[_syndromes(words)]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys for signed 64-bit fingerprints, and the index of each key's fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices, valid, primary = zip(*map(_nearby_indices, segments))
    keys, row_indices = [], []

    def add_keys(candidates: np.ndarray, mask: np.ndarray) -> None:
        keys.append(candidates[mask])
        row_indices.append(np.nonzero(mask)[0])

    def expand_to_grid(
        a: np.ndarray, b: np.ndarray, c: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return a[:, :, None, None], b[:, None, :, None], c[:, None, None, :]

    for kind, (exact_segment, fuzzy_segment) in enumerate(
        permutations(range(3), 2), start=1
    ):
        prefix = kind << _KIND_SHIFT | segments[exact_segment][:, None] << _INDEX_BITS
        add_keys(prefix | indices[fuzzy_segment], valid[fuzzy_segment])
    (a, b, c), (has_a, has_b, has_c), (p, q, r) = (
        expand_to_grid(*x) for x in (indices, valid, primary)
    )
    add_keys(
        (a << _INDEX_BITS | b) << _INDEX_BITS | c,
        has_a & has_b & has_c & (p & q | (p | q) & r),
    )
    return np.concatenate(keys), np.concatenate(row_indices)


def _nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return six codeword indices per word, with masks for the distinct and the primary ones.

    A codeword is primary if it is the word's nearest or has even weight. Neighbouring words either
    share their nearest codeword, or each has the other's among its six. In that case the two
    codewords are seven bits apart, so one has even weight.
    """
    codewords = words[:, None] ^ _nearby_errors()[_syndromes(words)]
    valid = np.diff(codewords, axis=1, prepend=-1) != 0
    primary = (np.bitwise_count(codewords) % 2 == 0) | (
        codewords == decode(words)[:, None]
    )
    return codewords >> _CHECK_BITS, valid, primary


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    patterns = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return errors[np.argsort(_syndromes(errors))]


@cache
def _nearby_errors() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4.

    Each row holds either six distinct patterns or one pattern repeated six times.
    """
    words = _errors_by_syndrome()[:, None]
    errors = words ^ decode(words ^ 1 << np.arange(_WORD_BITS))
    return np.array([np.resize(np.unique(row), _MOST_INDICES) for row in errors])
