"""Vectorised hashing of words, characters and n-grams, deterministic across processes."""

import numpy as np
import regex
import xxhash

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_case_folding_table(char_class: str) -> np.ndarray:
    """Map code points in the regex class ``char_class`` to lowercase, and all others to 0."""
    table = np.zeros(0x110000, np.uint32)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    for match in regex.finditer(f"{char_class}+", all_chars):
        # The dotted capital I (U+0130) is the only character that lowercases to two characters.
        table[match.start() : match.end()] = code_points(
            match[0].replace("İ", "i").lower()
        )
    return table


class RangeHashes:
    """Polynomial prefix hashes for hashing any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(values) + 1, _GOLDEN_RATIO_64_INVERSE).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
