"""Recompression (Jeż, 2015) of word sequences, to give identical windows the same anchor.

Each pass collapses every run of equal symbols into one symbol. It then partitions the symbols into
left and right sets, and replaces every adjacent left-right pair with a new symbol. A symbol is
identified by a hash of its parts, and one bit of that hash determines its side. Hashes and sides
are thus consistent across the corpus, with no dictionary to shuffle between passes.

How a symbol is compressed depends only on its neighbours. Its *span* is the range of words examined
to build it; wherever those words recur, so does the symbol. A window's words therefore determine
all symbols whose spans lie inside it. The highest-level one is the window's anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardlens.llm.hashing import GOLDEN_RATIO_64, mix64

# Wider anchors match less often by chance, but each one covers fewer windows.
ANCHOR_WINDOW_FRACTION = 0.5

# Bit layout of a packed rank, from the lowest bit: span start, hash, span width, level.
_HASH_AT, _WIDTH_AT, _LEVEL_AT = 32, 50, 58
_WIDEST, _TOP_LEVEL = 255, 31


class Symbols(NamedTuple):
    """A sequence of symbol hashes (``names``) and their word spans, with ``ends`` exclusive."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_compression_levels(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the word hashes as symbols, then the result of each compression pass, indefinitely."""
    symbols = Symbols(
        word_hashes, np.arange(len(word_hashes)), np.arange(len(word_hashes)) + 1
    )
    while True:
        yield symbols
        symbols = _compress_pairs(_compress_runs(symbols))


def find_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the anchor span for each sliding window."""
    n_windows = len(word_hashes) - window + 1
    if n_windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    max_width = min(max(int(ANCHOR_WINDOW_FRACTION * window), 1), _WIDEST)
    # Each symbol's rank is applied to blocks of windows whose union is exactly those containing it.
    block_size = window - max_width + 1
    min_ranks = np.full(len(word_hashes) + window, np.iinfo(np.int64).max)
    for level, (hashes, starts, ends) in zip(
        range(_TOP_LEVEL + 1), iter_compression_levels(word_hashes)
    ):
        eligible = np.flatnonzero(ends - starts <= max_width)
        if not len(eligible):
            break
        hashes = hashes[eligible]
        starts = starts[eligible]
        ends = ends[eligible]
        tiebreakers = (hashes >> (64 - _WIDTH_AT + _HASH_AT)).view(np.int64)
        ranks = (_TOP_LEVEL - level) << _LEVEL_AT | (ends - starts) << _WIDTH_AT
        ranks |= tiebreakers << _HASH_AT | starts
        for offset in range(0, window, block_size):
            np.minimum.at(
                min_ranks, np.minimum(ends + offset, starts + max_width), ranks
            )
    min_ranks = _rolling_minimum(min_ranks, block_size)[window:][:n_windows]
    starts = min_ranks & (2**_HASH_AT - 1)
    return starts, starts + (min_ranks >> _WIDTH_AT & _WIDEST)


def _compress_runs(symbols: Symbols) -> Symbols:
    hashes = symbols.names
    first_idx, last_idx = _group_bounds(hashes[1:] == hashes[:-1])
    run_hashes = mix64(
        hashes[first_idx] + (last_idx - first_idx + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return Symbols(run_hashes, *_combined_span(symbols, first_idx - 1, last_idx + 1))


def _compress_pairs(symbols: Symbols) -> Symbols:
    hashes = symbols.names
    is_left = (hashes & 1).astype(bool)
    first_idx, last_idx = _group_bounds(is_left[:-1] & ~is_left[1:])
    # A left symbol depends on the next symbol; an unpaired right symbol depends on the previous one.
    context_idx = first_idx - 1 + is_left[first_idx]
    pair_hashes = mix64(hashes[first_idx] * GOLDEN_RATIO_64 + hashes[last_idx])
    return Symbols(pair_hashes, *_combined_span(symbols, context_idx, context_idx + 1))


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last_idx = np.flatnonzero(np.append(~merges_with_next, True))
    return np.append(0, last_idx[:-1] + 1), last_idx


def _combined_span(
    symbols: Symbols, first_idx: np.ndarray, last_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the span of each symbol range. Out-of-bounds ranges are made too wide to be anchors."""
    starts = np.append(symbols.starts, symbols.starts[0] - _WIDEST)
    ends = np.append(symbols.ends, symbols.ends[-1] + _WIDEST)
    return starts[first_idx], ends[last_idx]


def _rolling_minimum(values: np.ndarray, window: int) -> np.ndarray:
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values[step:] = np.minimum(values[step:], values[:-step])
        covered += step
    return values
