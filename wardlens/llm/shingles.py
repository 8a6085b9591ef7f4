"""Word shingling and Jaccard similarity for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np

from wardlens.llm.hashing import GOLDEN_RATIO_64, mix64, hash_words


@dataclass(frozen=True)
class JaccardRule:
    """Match texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words forms a single shingle. A text with no words has no shingles and never matches.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 50 <= self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 50 to 100, and width at least 1")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of a UTF-8 text, in ascending order."""
        word_hashes = hash_words(text.lower().split())
        width = min(self.width, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset:][: len(hashes)]
        hashes = np.sort(mix64(hashes))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two complete shingle sets meet the Jaccard similarity threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )
